"""Operators for preparing language-model training data.

Each module holds one operator as functions from DataFrame to DataFrame;
``queries`` applies them to the tables of a folder.

The functions that run inside Spark's Python workers are sent there by value,
so the package has to be installed where the job starts only.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
