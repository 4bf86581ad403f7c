"""Product analytics on Spark: ETL, reports, anomaly alerts and A/B tests."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
