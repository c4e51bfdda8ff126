"""Load, store and analyse the economic time series of many economies on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few numpy helpers that run inside tasks are shipped with the job. Executors
# need numpy, pandas and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
