"""Operators that prepare a text corpus for training language models.

Each module holds one operator with its own interface and a query of
``(spark, sf_dir)`` that applies it to a whole table. The package is pickled
by value, so executors run its functions without having it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
