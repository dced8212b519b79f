"""Operators that prepare a text corpus for training language models.

Document operators take a DataFrame with an integer `doc_id` and a `text` column, and handle edge cases consistently:

* Null text is treated as empty. Long texts are never truncated.
* A document is identified by the combination of its ID and text, so IDs may be null or duplicated.
* Per-document results are emitted for every duplicate row; the licence report lists each document once.
* Empty input produces empty output.
* Other columns are ignored, regardless of their names. Operators that return input rows pass them through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
