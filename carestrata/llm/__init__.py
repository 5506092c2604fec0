"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with ``doc_id`` and ``text``. Operators that annotate rows take ``keep``, the input
columns to pass through. Other columns are ignored regardless of name, and an output column replaces a
passthrough column with the same name. Operators that filter rows preserve the input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
