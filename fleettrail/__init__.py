"""Bus telemetry on Spark: collect, validate, load and map GPS pings and stop events."""

import sys

from pyspark import cloudpickle

# Pickle the few Python UDFs by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
