"""Operators that prepare a text corpus for training language models.

Their tasks run Python code, so this package is pickled by value and shipped with each task. It
does not need to be installed on the executors.

All operators identify a document by its `doc_id` and text. Rows that match on both are treated as
one document, and each of them receives that document's result. Null ids sort last.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
