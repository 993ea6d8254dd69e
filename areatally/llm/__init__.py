"""Operators for preparing language-model training data.

Every operator is a function over DataFrames: it names the columns it reads,
ignores all others (so clashing column names do no harm) and states in its
docstring what nulls, empty texts, ties and repeated rows give. Functions
that run inside Python workers are shipped by value, so executors need the
third-party libraries but no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
