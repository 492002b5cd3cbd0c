"""Word counts and traffic forecasts over message streams and their archives, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side helpers by value, so this package does not need to be installed
# on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
