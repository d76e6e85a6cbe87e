"""Operators that prepare text, page and vector corpora for model training.

Functions of this package travel to executors with the job that uses them, so
only the driver needs the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
