"""Cloud security analytics on Spark.

Turns exported audit logs, network flow logs, labelled login features and identity / storage / firewall
configuration snapshots into security findings for a whole fleet of accounts.  Every analysis is a
``DataFrame -> DataFrame`` function (``cirrusguard.operators``); ``cirrusguard.plans`` wires them to the table
layout on disk, ``cirrusguard.streaming`` runs the continuous variants with Structured Streaming.
"""

from cirrusguard.functions.shipping import ship_by_value

# Functions that run inside Spark tasks (pandas UDFs, streaming state, model calls) travel with the task, so
# executors need no installed copy of this package.
ship_by_value(__name__)

__all__ = ["session", "schemas", "rules"]
