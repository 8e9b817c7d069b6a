"""Operators that turn a table of raw documents into language-model training data.

They take a DataFrame with ``doc_id`` (bigint) and ``text``. Nothing else in the library depends on
this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
