"""A Spark session configured for the report jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on at scale: adaptive execution (runtime join choice
# from measured sizes, partition coalescing, skewed-partition splitting) and a
# disk-backed state store for the streaming counters.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "playledger", master: str | None = None, **conf: str) -> SparkSession:
    """Get or create a session with ``RECOMMENDED_CONF`` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
