"""Operators that turn raw documents into training data for language models.

Each takes a DataFrame with its documented input columns, usually `doc_id` and `text`, and ignores or passes through
the others. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value, so executors need NumPy, Arrow and the text libraries installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
