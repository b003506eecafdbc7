"""Operators that prepare a text corpus for language-model training.

Each module holds one operator on DataFrames; :mod:`dbfleet.llm.queries` applies them to whole tables.
Functions that run inside tasks are sent to the Python workers by value, so the workers need only Spark,
NumPy and Arrow, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
