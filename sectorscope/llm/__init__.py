"""Operators that prepare text corpora for language-model training.  Nothing else in the library imports them."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers are shipped by value, so workers need no install of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
