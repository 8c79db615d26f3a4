"""Operators that prepare text for training language models.

The rest of the library does not depend on this package. Its code is pickled by value and shipped
with the tasks that use it, so executors need only NumPy and PyArrow.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
