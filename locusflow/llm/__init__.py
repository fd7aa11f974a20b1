"""Operators that prepare a text corpus for language model training.

No other part of the library imports this package. ``jobs`` applies the operators to the tables in
a data directory, and ``corpus`` describes their shared assumptions about documents.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need to have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
