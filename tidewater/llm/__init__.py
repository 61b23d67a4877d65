"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# functions that run in tasks travel with them, so workers need no copy of the package
cloudpickle.register_pickle_by_value(sys.modules[__name__])
