"""Corpus preprocessing for language model training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Null text is treated as empty.
Operators that add columns overwrite existing columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need only the third-party dependencies, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
