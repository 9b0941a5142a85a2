"""Preparation of text corpora for language-model training.

Each module holds one operation on DataFrames of documents, pages or
conversations; ``queries`` applies them with production parameters to the
tables of a data folder.

Functions of this package that run inside Spark's Python workers are sent to
them by value, so executors need no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
