"""Spark jobs that validate, reconcile and maintain business records."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle Python helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
