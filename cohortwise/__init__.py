"""Outcome and cost-effectiveness analytics for patient cohorts, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so that executors can run its functions without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
