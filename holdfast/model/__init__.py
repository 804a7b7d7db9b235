"""Churn model: training, scoring and explanation of boosted symmetric trees on Spark."""

import sys

from pyspark import cloudpickle

# This is the only code that runs in Python workers. Pickling it by value ships it with each task,
# so executors need NumPy and PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
