"""Spark session defaults and library-specific configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

HOT_KEY_ROWS = "spark.linetally.hotKeyRows"
BROADCAST_BYTES = "spark.linetally.broadcastBytes"
TASK_ROWS = "spark.linetally.taskRows"

_DEFAULTS = {
    "spark.app.name": "linetally",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Clean up checkpoints from earlier iterations and batches during long-running jobs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing call sites costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs with many small steps exceed the default of 100 entries, causing repeated compilation of the same code.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this library's jobs. Job results do not depend on this tuning."""
    conf = SparkConf().setAll(list({**_DEFAULTS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    if is_local(spark):
        # Files are cheap to open in local mode, so even small inputs are worth splitting across cores.
        cores = spark.sparkContext.defaultParallelism
        set_defaults(
            spark,
            {
                "spark.sql.shuffle.partitions": cores,
                "spark.sql.files.openCostInBytes": 2**18,
            },
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, "100000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate the partition count needed for each task to aggregate or sort its share of ``rows`` in memory."""
    return rows // int(spark.conf.get(TASK_ROWS, "1000000")) + 1


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, object]
) -> dict[str, object]:
    """Return the entries in ``defaults`` that are not already set on the session."""
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


def set_defaults(spark: SparkSession, defaults: Mapping[str, object]) -> None:
    for name, value in get_unset_defaults(spark, defaults).items():
        spark.conf.set(name, str(value))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def shuffles_sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily configure enough shuffle partitions for up to ``rows`` rows.

    AQE partition coalescing is disabled because it sizes tasks by compressed input bytes rather than output rows.
    """
    num_partitions = estimate_num_partitions(spark, rows)
    settings = {
        "spark.sql.shuffle.partitions": max(
            num_partitions, spark.sparkContext.defaultParallelism
        ),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, settings if num_partitions > 1 else {}):
        yield
