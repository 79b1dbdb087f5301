"""Text corpus preparation for language model training.

The operators take and return DataFrames. ``jobs`` applies each of them to a table directory, and
``python -m holdfast.llm`` runs those jobs. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
