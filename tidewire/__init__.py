"""tidewire: Spark jobs that collect, label, normalise, classify and stream short posts.

The package is plain functions over DataFrames and Columns; see the README for
the list of jobs.  Python functions that run inside tasks (a few pandas UDFs)
are shipped by value, so executors need PySpark but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
