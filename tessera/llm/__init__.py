"""Operators for preparing language-model training data at scale."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, so these
# need Python, numpy, pandas, pyarrow and zstandard but no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
