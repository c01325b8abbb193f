"""Collaborative-filtering recommenders as PySpark jobs.

``sources`` reads inputs, ``storage`` persists tables, ``functions`` provides column expressions,
``operators`` provides DataFrame transformations, ``streaming`` updates results incrementally, and
``plans`` composes them into complete jobs. ``kernels`` holds the NumPy routines run inside tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
