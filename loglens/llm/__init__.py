"""Preparation of language-model training data on Spark DataFrames.

Each module holds one operator and its query over ``documents``, ``pages`` or
``conversations``. Functions that run in Python workers are sent by value, so
executors need the third-party packages but not this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
