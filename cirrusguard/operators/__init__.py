"""Security analyses as ``DataFrame -> DataFrame`` functions."""
