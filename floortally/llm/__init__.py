"""Text preparation for language model training: deduplication, filtering, scoring, formatting and mixing.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise:

- Rows with a null ID are ignored, and rows that share an ID count as one document (see ``deduplicate_by_id``).
- Null text is treated as an empty string. Text is never truncated.
- Other columns are ignored or passed through unchanged, regardless of their names.
- Empty input produces an empty result with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
