"""marquee: a Spark-native engine for building and querying a title catalog.

The package turns raw title, rating and credit dumps into a clean catalog,
keeps an incrementally maintained vector table of the catalog, and answers
whole tables (or streams) of chat questions with intent detection, exact or
approximate cosine top-k retrieval, input guards, prompt assembly and
per-conversation memory.  Every step is a DataFrame -> DataFrame operator.

Layout:
  sources/    readers and writers for the dump formats and landed tables
  functions/  column-level helpers (text rules, number grammar, JSON, encoder)
  operators/  DataFrame operators grouped by stage
  plans/      end-to-end jobs that read a folder of tables and compose operators
  streaming/  Structured Streaming forms of the incremental jobs
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python workers may not have this package on their path (a cluster often
# ships only the driver's code).  Functions and classes of the package that
# run inside tasks are therefore pickled by value, not by module reference.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
