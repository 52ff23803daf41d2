"""Operators that turn a corpus of documents into training data for language models.

Every operator takes a DataFrame with an integer `doc_id` and a string `text`. Unless documented
otherwise, it reads no other columns, regardless of their names. Empty input produces an empty
result. IDs may be null or duplicated: a document is identified by its (`doc_id`, `text`) pair.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
