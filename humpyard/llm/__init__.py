"""Text corpus preprocessing for language model training. Nothing else in Humpyard depends on it.

Documents are rows with ``doc_id`` and ``text`` columns. See this package's README for an overview.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
