"""Operators that turn a corpus into training data for language models.

Each takes a DataFrame of documents with the columns ``doc_id`` and ``text``. Unless documented otherwise, an operator:

- returns one row per input row, preserving duplicates and null ids, so empty input gives empty output;
- treats null text as an empty string and never truncates text;
- reads only its documented columns, so other columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
