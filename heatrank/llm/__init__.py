"""Operators that turn a text corpus into training data for language models.

A column added by an operator replaces any input column of the same name. Temporary columns never
collide with input columns, so all other names are safe to use.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
