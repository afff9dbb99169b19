"""Operators that prepare text, vectors, pages and conversations for training language models.

Each module holds one operator with a general interface on DataFrames, and a ``run_*``
function that applies it to the stored tables of a folder.  Input columns that an operator does
not name may have any name that does not begin with an underscore.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions sent to the executors carry their code along, so the library need not be installed there.
register_pickle_by_value(sys.modules[__name__])
