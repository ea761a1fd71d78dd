"""Shipping Python helpers to executors.

Spark pickles a UDF's function by reference when its module can be imported on the
driver, and the executors' Python workers then need the same package installed.
Registering a module for pickling by value sends its code with each task instead, so
the library's few Python helpers run on any cluster where PySpark itself runs.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_by_value(module: ModuleType) -> None:
    """Pickle the functions of ``module`` by value when Spark sends them to executors."""
    cloudpickle.register_pickle_by_value(module)
