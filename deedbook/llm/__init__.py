"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its functions are pickled by value, so executors need
NumPy, PyArrow, xxhash and tokenizers installed, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
