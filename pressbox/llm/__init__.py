"""Operators that turn a table of documents into training data for language models.

A document table has a ``text`` column and an integer ``doc_id``. All operators follow these rules:

- Null text is treated as an empty string, and empty input produces empty output.
- ``doc_id`` need not be unique. Rows with the same id and text are one document and get the same
  result; rows that share only the id are different documents. Null ids sort last.
- Operators that add columns overwrite input columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
