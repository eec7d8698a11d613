"""Corpus preparation for language model training: filter, deduplicate, redact, mix and pack.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator states otherwise:

- null text is treated as empty, and a null or duplicate ``doc_id`` gets no special handling;
- every input row gets a result, duplicate rows get the same one, and empty input gives empty output;
- other columns pass through, unless overwritten by an output column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
