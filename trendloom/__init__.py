"""Trend, sentiment and topic analytics for streams of short public messages, built on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so the few NumPy helpers that run on executors are serialized with their tasks,
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
