"""Broadcast this package's objects to executors that do not have the package installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """A wrapper that serializes with cloudpickle and unpickles as the wrapped value.

    A plain broadcast would pickle the value's class by reference, storing only its name.
    """

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size, together with its code."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
