"""Broadcast this package's objects to executors that do not have the package installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size value along with its code. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Wrapper that serializes a value with cloudpickle and unpickles as that value.

    Broadcasts use standard pickle, which would store only a reference to the value's class.
    """

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
