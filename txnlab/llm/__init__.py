"""Operators that clean, deduplicate, score and tokenize a text corpus for language-model training.

They take documents with a ``text`` column and, where rows are compared, a ``doc_id``. Edge cases
are handled consistently: null text is treated as empty, long texts are never truncated, empty input
gives an empty result, and ids may be null or duplicated. Operators that add columns overwrite input
columns of the same name and preserve all others; the remaining operators ignore extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
