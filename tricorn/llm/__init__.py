"""Operators that prepare training data for language models.

Nothing else in the library imports this package. Its operators read documents as ``(doc_id, text)``
and accept extra columns. Operators that return their input rows pass those columns through, unless
an output column of the same name overwrites one. Operators that return a new table ignore them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
