"""Operators that turn web pages and raw documents into training data for language models.

Nothing else in the library depends on this package. See its README for an overview.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors can run its code without having the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
