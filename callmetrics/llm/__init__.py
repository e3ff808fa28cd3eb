"""Text corpus preprocessing for language model training.

Each operator takes a DataFrame of documents, reads only the columns it needs (usually an integer
``doc_id`` and a string ``text``) and returns a new DataFrame, so extra input columns never cause
name collisions. Texts are processed whole, and task memory scales with the longest text rather
than the row count. ``jobs`` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
