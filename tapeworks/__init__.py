"""Trade-feed ingestion, bars and market analytics on PySpark.

Raw exchange frames are parsed into a trade log, which is aggregated into minute and hour bars that
serve lookback queries. ``tapeworks.plans`` provides ready-made jobs over a directory of tables. The
other packages provide the DataFrame transformations and streams those jobs are built from.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few functions that run inside tasks ship with the job, and executors don't
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
