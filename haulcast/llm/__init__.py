"""Corpus preprocessing for language model training: filtering, deduplication and tokenization.

Operators take DataFrames with a ``text`` column, plus ``doc_id`` for cross-document operations.
``jobs`` applies them to a directory of tables, and ``stages`` chains some of them into a pipeline.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
