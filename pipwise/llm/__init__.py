"""Operators that turn raw documents into training data for language models.

A document DataFrame has `doc_id` and `text` columns. Operators preserve all other columns regardless of name, except
that an output column overwrites an input column of the same name. The rest of the library doesn't depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
