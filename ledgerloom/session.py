"""Spark session settings that the analyses are tuned for.

Everything here is a configuration choice, not execution logic: adaptive query
execution re-plans joins and coalesces shuffle partitions from runtime
statistics, splits skewed join partitions, and timestamps are read in UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Settings applied to every session built by :func:`build_session`.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "ledgerloom", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the library's defaults.

    ``shuffle_partitions`` should be sized so that one shuffle partition holds a
    few hundred megabytes at the target data size (for example about 40,000
    for 10 TB of shuffled data); AQE coalesces partitions that turn out small
    and splits skewed join partitions. Scan splits follow
    ``spark.sql.files.maxPartitionBytes`` (128 MB by default), which suits
    large Parquet files with several row groups.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for staged tables and checkpoints.

    It is the folder that ``spark.checkpoint.dir`` names. A session without that
    setting uses a folder beside the tables of its warehouse, which every
    executor can reach as well.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return path.rstrip("/")


def use_checkpoints(spark: SparkSession) -> None:
    """Make ``checkpoint()`` usable, in :func:`shared_dir` unless the session has a folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
