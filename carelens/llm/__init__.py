"""Operators that prepare a text corpus for training a language model."""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
