"""rasflow: RAS log analytics and alert labelling on Apache Spark.

Raw supercomputer RAS log lines (from a message topic or from log files) are
structured into typed events, matched to message templates, turned into the
30 integer model inputs, labelled Alert / Non-alert by a tree forest and
stored, then reported on by dashboard-style aggregations.  Every step is a
``DataFrame -> DataFrame`` transformation built from Spark SQL expressions,
so the same code runs in batch and in Structured Streaming.
"""

import sys

from pyspark import cloudpickle

# Python functions that run on executors (the Arrow-batched forest walk, the
# fallback scorer) are shipped by value, so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "sinks", "streaming"]
