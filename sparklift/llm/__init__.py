"""Operators that prepare text for language-model training, each over a whole table of documents."""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel by value, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
