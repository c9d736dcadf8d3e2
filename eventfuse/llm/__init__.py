"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; `jobs` binds them to a
data folder. Functions that run inside tasks travel with the task, so executors need no
installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
