"""Initialize large objects once per Python worker and reuse them across tasks."""

import pickle
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Broadcast ``factory`` with its closure, and return a getter that caches its result.

    The result is cached in the broadcast variable, so a worker releases it when it moves to another
    job. If a worker is lost, the result is simply rebuilt. The caller must bound its size.
    """
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["recipe"])()
            del cache["recipe"]
        return cache["value"]

    return get_or_create
