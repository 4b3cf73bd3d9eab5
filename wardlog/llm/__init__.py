"""Operators that turn raw pages and documents into training data for language models.

A document table has ``doc_id`` and ``text`` columns. All operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Rows with a null ``doc_id`` are dropped.
- Rows with the same ``doc_id`` are assumed to be exact duplicates.
- Other columns are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
