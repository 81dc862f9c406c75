"""cadence: bike-rental demand and text analytics as distributed Spark jobs.

The package is organised by layer:

- ``sources``   readers for the loaded tables and raw CSV export lines, and sinks;
- ``functions`` column expressions (validation rules, tokenisation, hashing);
- ``operators`` DataFrame-to-DataFrame building blocks (cleaning, busy hours,
  text statistics, profiling, features, models, clustering, tuning);
- ``plans``     the named jobs, each a function of ``(spark, data_dir)``;
- ``streaming`` Structured Streaming versions of the loading and counting jobs.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # Functions of this package that run inside Python workers (the
    # mapInPandas steps) are shipped by value, so executors need only
    # PySpark, NumPy and pandas, not an installed copy of the package.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
