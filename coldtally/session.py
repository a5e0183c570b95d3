"""Spark session configuration tuned for this library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

#: Streaming state grows with key cardinality, so keep it on disk in RocksDB, off the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These settings do not affect results, so the jobs also work with any other session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let AQE split skewed join partitions at runtime, even if it requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every partition of one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    **STATE_SETTINGS,
    # Report, streaming and iterative jobs have too many stages for the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, which many rules or filters could generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the call site of every column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local mode inputs are small: use few shuffle partitions and split small files across cores.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "512k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("coldtally").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark.sparkContext.master.startswith("local"):
        for name, value in LOCAL_SETTINGS.items():
            if not spark.sparkContext.getConf().contains(name):
                spark.conf.set(name, value)
    return spark
