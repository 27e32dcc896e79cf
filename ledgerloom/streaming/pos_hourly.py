"""Live per-store hourly till sales, kept current as till lines arrive.

Lines arrive in ``received_at`` order, up to ``lateness`` (ten days) after
they were sold, and tills resend some lines. The stream:

* derives an event time from ``sold_at``'s wall clock read as UTC, so hour
  buckets never depend on the session time zone, and sets the watermark
  ``lateness`` behind the latest sale seen: a line sold ten days before the
  newest one still updates its hour, and older state is dropped;
* drops resent lines with ``dropDuplicatesWithinWatermark`` on ``line_id``,
  whose state is evicted once the watermark passes;
* aggregates per store and hour in update mode, and writes each micro-batch's
  changed rows to its own ``batch_id=N`` folder, overwriting that folder on a
  retry. A restarted query re-runs an uncommitted batch with the same id and
  data, so nothing is lost or counted twice.

The current value of an hour is its row from the latest batch, which
:func:`read_hourly_sales` picks per key with ``max_by``.

The sink grows by one small folder per micro-batch, holding only the hours
that batch changed. A long-running deployment folds it now and then with
:func:`fold_hourly_sales` into a new snapshot folder; readers then pass that
snapshot to :func:`read_hourly_sales`, which adds only the later batches
(partition pruning on ``batch_id`` skips the folded ones).

State size: the deduplication keeps one entry per line sold within the
last ``lateness``, the aggregation one per store and hour still open. For
large volumes run the query with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which keeps that state
on local disk instead of executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions import sum_exact
from ledgerloom.schemas import POS_SALES

KEYS = ("store_location", "hour_start")


def _event_time():
    s = F.col("sold_at")
    return F.make_timestamp(F.year(s), F.month(s), F.dayofmonth(s), F.hour(s), F.minute(s),
                            F.second(s), F.lit("UTC"))


#: Ten days, and a second because a line exactly at the limit would count as late.
LATENESS = "10 days 1 second"


def hourly_store_sales(lines: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Per store and hour of ``sold_at``: distinct lines, quantity and sales, over a stream.

    Works on a streaming DataFrame (with a watermark ``lateness`` behind the
    latest sale) or on a batch DataFrame of till lines, which gives the same
    figures in one pass.
    """
    hour_start = F.make_timestamp_ntz(F.year("sold_at"), F.month("sold_at"),
                                      F.dayofmonth("sold_at"), F.hour("sold_at"), F.lit(0), F.lit(0))
    events = lines.withColumn("_event", _event_time())
    if lines.isStreaming:
        events = events.withWatermark("_event", lateness).dropDuplicatesWithinWatermark(["line_id"])
    else:
        events = events.dropDuplicates(["line_id"])
    return (events.groupBy("store_location", F.window("_event", "1 hour").alias("_w"),
                           hour_start.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").cast("bigint").alias("quantity"),
                 sum_exact(F.col("quantity") * F.col("unit_price"), 2).alias("sales"))
            .drop("_w"))


def _write_batch(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
    return write


def start_hourly_sales_stream(spark: SparkSession, source: str, checkpoint: str, sink: str,
                              lateness: str = LATENESS, available_now: bool = False,
                              processing_time: str | None = None,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream from Parquet till files arriving under ``source``.

    ``checkpoint`` and ``sink`` must be on shared storage; restarting with the
    same ``checkpoint`` resumes where the last committed batch ended.
    ``available_now`` processes what has arrived and stops.
    """
    reader = spark.readStream.schema(POS_SALES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    hourly = hourly_store_sales(reader.parquet(source), lateness)
    writer = (hourly.writeStream.outputMode("update")
              .foreachBatch(_write_batch(sink))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_hourly_sales(spark: SparkSession, sink: str, snapshot: str | None = None) -> DataFrame:
    """The current hourly figures: for each store and hour, the row of the latest batch.

    With ``snapshot`` (a folder written by :func:`fold_hourly_sales`), the
    snapshot's rows stand for every batch it folded and only later batches
    are read from the sink.
    """
    batches = spark.read.parquet(sink)
    cols = [*KEYS, "lines", "quantity", "sales", "batch_id"]
    if snapshot is not None:
        folded = spark.read.parquet(snapshot)
        last = folded.agg(F.max("batch_id")).scalar()
        batches = batches.where(F.col("batch_id") > last).select(*cols).unionByName(
            folded.select(*cols))
    latest = F.max_by(F.struct("lines", "quantity", "sales"), "batch_id")
    return (batches.groupBy(*KEYS).agg(latest.alias("_v"))
            .select(*KEYS, "_v.lines", "_v.quantity", "_v.sales"))


def fold_hourly_sales(spark: SparkSession, sink: str, target: str,
                      snapshot: str | None = None) -> str:
    """Write the current hourly figures, with the last batch they include, to ``target``.

    ``target`` must be a new folder; nothing is deleted. Returns ``target``,
    to be passed as ``snapshot`` to later reads and folds.
    """
    source = spark.read.parquet(sink)
    last = source.agg(F.max("batch_id")).scalar()
    current = read_hourly_sales(spark, sink, snapshot)
    current.withColumn("batch_id", last.cast("long")).write.parquet(target)
    return target
