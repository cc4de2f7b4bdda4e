"""Make a package whose functions run inside Spark tasks usable on executors without installing it.

Functions of a registered package (and its submodules) are serialised by value together with the task,
instead of by import path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
