"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface, and the named
query that runs it over the standard tables.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's code with them, so that executors need only the
# third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
