"""starforge: turn raw restaurant-inspection feeds into cleaned tables and star schemas on Spark.

The package is a library of DataFrame operators (``functions``, ``operators``), file and table
connectors (``sources``), Structured Streaming jobs (``streaming``) and the composed table
pipelines and reports (``plans``). ``starforge.jobs`` exposes every table and report as a
function of ``(spark, folder)`` that reads the raw tables from ``folder``.
"""

import sys

from pyspark import cloudpickle

# Ship the package's task-side helpers (pandas UDFs, CSV record splitting, streaming state
# functions) with the job itself, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "sources", "streaming", "plans", "jobs"]
