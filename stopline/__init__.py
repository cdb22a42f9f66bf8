"""Road-violation analytics on Apache Spark: cleaning, reports, hotspots and camera rules."""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run in Python workers by value, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
