"""tradejot: a PySpark trade-journal engine.

The few Python functions that run inside Spark tasks (Arrow-batched record
parsing and per-key streaming state) are pickled by value, so executors need
only PySpark, pandas and pyarrow, not this package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
