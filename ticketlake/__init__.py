"""Spark jobs that ingest support tickets from raw exports and streams and generate answers with citations."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few functions that run in Python workers are serialized with their tasks.
# Executors then need only PySpark, Arrow and NumPy, not a copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
