"""Operators that turn raw web pages and documents into training data for language models.

A document DataFrame has an integer `doc_id` and a `text` column; other columns are passed through. All operators
handle edge cases the same way:

- Null text is treated as empty. Empty input returns an empty result with the usual schema.
- A null `doc_id` sorts last.
- Rows with the same id and text are treated as one document, and each row gets that document's result.
- An output column overwrites any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
