"""Operators that prepare a text corpus for training language models. The rest of the library does not use them.

Documents are rows with a bigint ``doc_id`` and a string ``text``. Unless documented otherwise, null text is
treated as empty, each row is a separate document even if its id is null or duplicated, other columns are ignored
regardless of their names, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
