"""Operators that prepare documents and embeddings for language-model training.

Each module holds one operator with a general interface over DataFrames, and
the thin query that applies it to a folder of tables.  Functions that run on
executors are sent there whole, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
