"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own parameters; ``jobs`` applies them
to the shared tables.  Operators take and return DataFrames and run on whole
tables and whole texts.
"""

import sys

from pyspark import cloudpickle

# tasks get this package's functions with their code, so workers need no copy of it
cloudpickle.register_pickle_by_value(sys.modules[__name__])
