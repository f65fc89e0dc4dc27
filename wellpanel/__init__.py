"""Spark jobs for well-being metrics by country and year."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so that helpers used in Python workers are serialised with each task and the
# package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
