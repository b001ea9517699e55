"""Operators that prepare text, pages and vectors for training language models.

Each operator is a module with functions over DataFrames; ``queries`` applies
them to whole tables. The code that runs inside tasks is sent along with the
job, so executors need only the public packages it uses.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
