"""Audit, decompose, describe and forecast many time series at once with PySpark."""

import sys

from pyspark import cloudpickle

from seasonloom.panel import Panel

__all__ = ["Panel"]
__version__ = "0.1.0"

# Serialize the NumPy kernels by value with their tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
