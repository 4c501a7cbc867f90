"""lapse: customer-churn features, labels, audits and models as Spark jobs.

The package turns a raw event log into point-in-time per-user features over
trailing windows, derives forward-looking churn labels, audits data quality
and label leakage, and trains, calibrates and evaluates boosted-tree churn
models. Every step is a DataFrame-to-DataFrame function, so the whole flow
runs as distributed Spark SQL and MLlib jobs.

Layout:
  sources/    reading, normalising and writing tables
  functions/  column expressions (time parsing, binning, column lists)
  operators/  table-level operators (anchors, windows, labels, audits, ...)
  plans/      whole jobs that read tables from a folder and chain operators
  streaming/  Structured Streaming versions of ingest and online-table upkeep
"""

import sys

from pyspark import cloudpickle

# Pandas functions run on Python workers; shipping this package's code with
# them (by value) means workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOWS = (7, 14, 30, 60, 90)
