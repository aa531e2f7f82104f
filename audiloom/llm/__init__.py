"""Operators that turn raw documents and web pages into training data for language models.

Documents are rows with an integer `doc_id` and a `text`. All operators follow these conventions:

- Null text is treated as empty, and invalid UTF-8 is decoded with replacement characters.
- Text is never truncated, regardless of length.
- Empty input produces an empty result with the same output schema.
- Other columns pass through unchanged, unless overwritten by an output column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
