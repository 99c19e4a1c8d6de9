"""SparkSession setup, including the settings needed for correct results and bounded task memory."""

from pyspark.sql import SparkSession

# Keep the last value for duplicate JSON keys instead of failing to parse the object.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# A task holds several off-heap copies of each Arrow batch it sends to Python. Spark's default limit lets a batch
# of long strings grow to 64 MB. A single row that exceeds the limit is still sent in full.
MEMORY_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4000000"}

_STATE_STORES = "org.apache.spark.sql.execution.streaming.state"

# These only affect performance, memory usage and timestamp display.
TUNING_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORES}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def create_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a tuned session. Leave `master` unset under spark-submit; `settings` override the defaults."""
    conf = TUNING_DEFAULTS | MEMORY_DEFAULTS | REQUIRED_SETTINGS | (settings or {})
    builder = SparkSession.builder.appName("tallyforge").config(map=conf)
    return (builder.master(master) if master else builder).getOrCreate()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session. Every reader calls this.

    Memory defaults are also applied, unless the session already sets them.
    """
    missing_defaults = {
        key: value
        for key, value in MEMORY_DEFAULTS.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (missing_defaults | REQUIRED_SETTINGS).items():
        spark.conf.set(key, value)
    return spark
