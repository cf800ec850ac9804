"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# This package's functions travel to the executors with each job; nothing need be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
