"""Utilities for broadcasting models to executors."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

from intentloom.errors import SizeLimitError

MAX_MODEL_BYTES = 2**30


def check_model_size(n_bytes: int, description: str) -> None:
    """Raise if a model exceeds the per-task size limit. Model size does not scale with the number of messages."""
    if n_bytes > MAX_MODEL_BYTES:
        raise SizeLimitError(
            f"{description} takes {n_bytes:,} bytes, more than the {MAX_MODEL_BYTES:,} that a task may hold"
        )


def broadcast_model(value: object, n_bytes: int, description: str) -> Broadcast:
    """Broadcast ``value`` after checking its size. Each Python worker loads it once and reuses it across tasks."""
    check_model_size(n_bytes, description)
    return SparkSession.active().sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Wrapper that serializes a value with cloudpickle and unpickles as the value itself.

    Unlike a task closure, a broadcast would otherwise pickle the value's class by reference only.
    """

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)
