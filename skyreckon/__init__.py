"""Cleaning, statistics, models and text analysis for aviation accident records on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few numeric helpers used in tasks are serialized with them. Executors
# then need only NumPy, pandas and PyArrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
