"""Spark jobs for patent analytics, uploaded tables, and AI agent logs, memories and files."""

import sys

from pyspark import cloudpickle

# Pickle the Python helpers used in tasks by value, so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
