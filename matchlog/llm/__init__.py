"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. Unless documented otherwise:

- Texts are never truncated. Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD.
- There is one output row per input row, so duplicate rows get identical results and empty input
  gives empty output.
- A null or duplicate ``doc_id`` is allowed. Such rows are distinguished by their text, and null
  ids sort last where order matters.
- Other columns are never read, whatever their names. Filters and rewrites pass them through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
