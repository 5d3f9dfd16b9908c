"""Location-aware rating analytics and restaurant recommendation on Apache Spark.

``plans`` and ``streaming`` contain the runnable jobs. They are built from ``sources`` (readers and
writers), ``functions`` (column expressions), ``operators`` (DataFrame transformations) and ``models``.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers used in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
