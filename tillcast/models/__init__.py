"""Boosted-tree models of the sales amount: training, persistence, scoring and forecasting."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each job and executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
