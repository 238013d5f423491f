"""Training-data preparation on Spark: sharding, packing, chat formatting,
de-duplication, quality rules, secret scans, nearest codes and source mixing.

Every operator takes a DataFrame with ``doc_id`` and ``text`` columns (or the
columns its docstring names), selects only what it needs, and so ignores any
further column whatever its name. ``jobs`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Task functions travel with the job: executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
