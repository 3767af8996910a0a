"""Operators that turn crawled pages and documents into training data for language models.

This package is pickled by value and shipped with task closures. Executors need NumPy, pandas,
PyArrow, xxhash, zstandard and tokenizers, but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
