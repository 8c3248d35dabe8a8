"""Operators that turn a corpus of raw documents into training data.

Tasks carry the code of these operators along, so executors need the listed
libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
