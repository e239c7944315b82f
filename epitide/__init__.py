"""Reproduction-number (Rt) surveillance on Spark.

A *task* models one location, disease and report, and a *job* is a set of tasks. Tasks are rows of a
table, so one Spark plan processes all of them and a failed task records a status without raising.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so executors need numpy and
# pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
