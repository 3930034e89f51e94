"""Operators that prepare a text corpus for training a language model. See ``README.md`` in this folder.

Documents are rows with ``doc_id`` and ``text`` columns. *Words* are delimited by ASCII whitespace,
and a null text has no words. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
