"""Forecast the direction of real home prices, for any number of regions, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side helpers by value, so executors need NumPy, pandas and PyArrow
# but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
