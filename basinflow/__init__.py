"""basinflow: flood-risk analytics over watershed rasters, written as Spark jobs.

The package turns tiled basin rasters into cell tables, derives labels and
features, selects features and trains classifiers with MLlib, scores tiles
and requests, looks points up in basin outlines, and fits extreme-value
curves that relate runoff depth to return period.  Every operator works on
all basins at once and returns a DataFrame.

Layout:

* ``sources``   - table readers with declared schemas, tile snapshots, sinks.
* ``functions`` - column-expression helpers (GEV formulas, geometry, hashing,
  request parsing).
* ``operators`` - DataFrame-to-DataFrame building blocks grouped by topic.
* ``plans``     - end-to-end jobs taking ``(spark, root)``, where ``root`` is the
  folder holding the input tables.
* ``streaming`` - Structured Streaming jobs over observations and requests.
"""

__all__ = ["layers", "session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Executor-side Python (pandas UDFs, grouped maps) is pickled by value so that
# workers need not have this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
