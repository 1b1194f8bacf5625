"""ergflow: Spark jobs that turn landing measurement records from rowing machines into
clean, date-partitioned Parquet datasets, plus the reports, audits and streams around them."""

import sys

from pyspark import cloudpickle

# Python code that runs inside tasks (row functions, the gzip decoder) is shipped by
# value with each task, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
