"""Football match analytics on Spark: cleaning, team features, outcome models and backtests."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Serialize the NumPy kernels with their tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
