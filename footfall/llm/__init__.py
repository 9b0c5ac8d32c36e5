"""Operators that prepare a text corpus for language model training.

Document operators read the columns ``doc_id`` (an integer) and ``text``. Unless an operator's
docstring says otherwise, edge cases are handled as follows:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- A null ``doc_id`` sorts last. Different texts with the same id are separate documents,
  ordered by a hash of the text.
- Rows with the same id and text count as one document, and each gets that document's result.
- Other columns are passed through. An input column with the same name as an output column is overwritten.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
