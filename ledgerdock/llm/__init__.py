"""Corpus preparation for language-model training: extract, filter, deduplicate, pack, write.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Nothing else in the library
imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
