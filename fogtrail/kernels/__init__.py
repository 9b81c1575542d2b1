"""Vectorised arithmetic that runs inside tasks, on Arrow batches of bounded blocks.

The functions travel with each task, so executors need NumPy and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
