"""Equity time-series analytics on Spark: from raw quotes and filings to evaluated stock picks."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
