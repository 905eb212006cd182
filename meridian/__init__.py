"""meridian: time-series, location, retail, trip-stream and matrix analytics as Spark jobs.

Every operator is a plain function from DataFrame(s) to a DataFrame (or a Column
expression), so pipelines compose with ``DataFrame.transform``. The ``plans``
package wires operators into end-to-end jobs over a folder of Parquet tables.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Python tasks (Pandas UDFs) are shipped
# by value, so executors need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
