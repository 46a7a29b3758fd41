"""A Spark session configured for the pricing jobs.

The jobs rely on adaptive execution: shuffle partitions are coalesced to the
advisory size, skewed join partitions (a policy id or region holding a large
share of rows) are split, and small sides are turned into broadcasts at run
time when their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every pricing session gets unless the caller overrides them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def pricing_session(
    app_name: str = "ratebook",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with :data:`DEFAULT_CONF` plus ``conf``.

    ``shuffle_partitions`` sets the initial number of shuffle partitions
    (adaptive execution coalesces them); leave it unset on a cluster whose
    defaults are sized for it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(int(shuffle_partitions))
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
