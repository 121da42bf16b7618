"""Operators that prepare a text corpus for training a language model. Nothing else in the library depends on them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed. They still need numpy, pyarrow and tokenizers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
