"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. Functions that report
on documents return only their documented columns, which avoids name collisions with other input columns. Functions
that filter or transform documents pass all other columns through unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need its dependencies installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
