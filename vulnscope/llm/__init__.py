"""Operators that prepare text corpora, chats and embeddings for training language models.

Nothing else in the library depends on this package. Its task code is pickled by value, so the
executors need NumPy, PyArrow, xxhash and the tokenizer libraries, but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
