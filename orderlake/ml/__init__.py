"""Train, score and evaluate the bad-review classifiers without collecting the dataset to the driver."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
