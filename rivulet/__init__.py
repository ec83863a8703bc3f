"""rivulet: keyed event and text processing on Spark DataFrames and Structured Streaming.

The library is a set of plain ``DataFrame -> DataFrame`` operators (``rivulet.operators``),
scalar column functions (``rivulet.functions``), table and stream readers and writers
(``rivulet.sources``), restartable streaming jobs (``rivulet.streaming``) and end-to-end
jobs that compose them over named tables (``rivulet.plans``).

Functions and stateful processors of this package are sent to Python workers by value,
so executors need only PySpark and pandas installed, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
