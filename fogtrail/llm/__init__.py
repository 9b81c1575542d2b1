"""Operators that turn a raw text corpus into training data for language models.

Nothing else in fogtrail depends on this package. Its code is pickled by value with each task, so executors need
NumPy, PyArrow, ``tokenizers`` and ``xxhash`` but not fogtrail itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
