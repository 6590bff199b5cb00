"""Operators that prepare text corpora for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. All operators process texts of any length without
truncation and return empty output for empty input. Operators that add columns preserve all input columns,
overwriting only those whose names match an output column.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's functions into task closures, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
