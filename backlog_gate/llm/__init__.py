"""Operators that turn raw web text into training data for language models.

Spark partitions, groups and joins the corpus; NumPy and Arrow handle computation within each task.
Operators select only the columns they need, which avoids name collisions with other input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
