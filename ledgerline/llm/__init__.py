"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Python tasks carry this package's functions with them, so that executors
# need numpy and pyarrow but no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
