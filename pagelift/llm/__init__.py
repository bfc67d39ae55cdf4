"""Operators that turn crawled pages, documents and chats into training data for language models.

Each operator takes and returns DataFrames. ``queries`` applies them to the tables in a data directory. Columns added
by an operator replace input columns of the same name, and all other input columns pass through.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
