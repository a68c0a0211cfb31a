"""Text corpus preprocessing for LLM training: filtering, deduplication, tokenization, batching.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. The jobs that
apply them to the tables of an input folder are in ``queries``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
