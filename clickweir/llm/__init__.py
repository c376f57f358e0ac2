"""Preprocessing of text corpora and embeddings for language-model training.

Nothing else in the library depends on this package. Unlike the rest, it runs Python on the executors. Its
functions are pickled by value with each job, so executors need only the third-party libraries installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
