"""Prepare text corpora for language model training: filtering, deduplication, scoring, mixing and token output.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. Operators that compute
metrics return ``doc_id`` and their metric columns. Operators that filter or edit preserve the input columns,
regardless of their names.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
