"""Kernels that run in Python workers on bounded batches of rows.

They are pickled by value and shipped with each task, so the package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
