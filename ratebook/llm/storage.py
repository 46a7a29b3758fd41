"""What outlives a task: intermediate results on shared storage, and tables that a Python worker keeps for its next tasks."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
_KEPT: dict[str, object] = {}


def kept(make: Callable[[str], T], path: str) -> T:
    """``make(path)``, made once per worker: Spark reuses its workers, so what one task has looked up serves the next.

    Only the latest is kept.
    """
    name = f"{make.__module__}.{make.__qualname__} {path}"
    if name not in _KEPT:
        _KEPT.clear()
        _KEPT[name] = make(path)
    return _KEPT[name]


def saved(frame: DataFrame) -> DataFrame:
    """The frame, computed once and written to the session's shared checkpoint folder.

    ``spark.checkpoint.dir`` names that folder on a cluster. Where no folder is set, one beside the warehouse is used.
    """
    ready(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame) -> DataFrame:
    """The frame, written as a table to the same folder and read again.

    Its size is then known. Size estimates of checkpoints multiply with every join, which long loops can't afford.
    """
    spark = frame.sparkSession
    ready(spark)
    path = f"{spark.sparkContext.getCheckpointDir()}/stored-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def ready(spark: SparkSession) -> None:
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        named = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir")
        context.setCheckpointDir(named or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
