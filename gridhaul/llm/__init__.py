"""Operators that prepare a text corpus for training language models.

The modules in this package define Spark jobs; `kernels` contains the per-batch logic their tasks
run. Document operators read the ``doc_id`` and ``text`` columns. Unless documented otherwise:

* null text is treated as empty, and text is never truncated;
* rows with a null ``doc_id`` are retained, but rank last when a single row must be selected;
* duplicate rows each get a result, and the ``drop_`` deduplication functions keep one of them;
* other columns are ignored, and are overwritten if they share a name with an output column;
* empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
