"""Text corpus preparation for language model training: scanning, filtering, deduplication, packing and sharding.

Operators take a DataFrame of documents with at least ``doc_id`` and ``text``. Unless documented otherwise,
they preserve every input row, including duplicates and rows with a null id, and add their results as new
columns. An existing column with the same name as a result is overwritten; all others are unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
