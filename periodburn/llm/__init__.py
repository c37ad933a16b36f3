"""Operators that prepare a text corpus for language model training.

Operators read the columns ``doc_id`` (an integer), ``text`` and, where relevant, ``source``. Those that add
columns to their input overwrite any existing column of the same name and pass the rest through unchanged.
Those that return a new table ignore extra columns. An empty input produces an empty result.
"""

from pyspark import cloudpickle

import periodburn

# Serialize task code by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(periodburn)
