"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Null text is always
treated as empty. Other columns are never read implicitly: an operator that adds columns overwrites
any with the same name and passes the rest through.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
