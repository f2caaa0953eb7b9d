"""Prepare a text corpus for training a language model: scan, filter, deduplicate, mix and pack.

Every operator takes documents with an integer ``doc_id`` and a ``text`` column, and processes each
text in full. Unless documented otherwise:

* null text is treated as an empty string;
* every input row gets its own result, even if its ``doc_id`` is null or duplicated;
* empty input produces an empty result with the usual schema;
* other columns are ignored, regardless of name. An operator that adds columns to the documents
  overwrites existing columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
