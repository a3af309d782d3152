"""Prepare a text corpus for LLM training: filtering, deduplication, PII scrubbing, tokenization and sharding.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise, they preserve
all rows and other columns, overwrite columns that share a name with their outputs, and treat null text as empty.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
