import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the package by value so its code ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
