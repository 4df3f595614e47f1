"""Alerts about daily files that are overdue, raised while other files keep arriving.

The stream reads the log of landed files: Parquet files with each file's path,
arrival and body.  Time is what the log says: it stands at the latest arrival seen.
Every micro-batch keeps, in folders of its own below ``<root>/missing_files``,

* ``arrivals/batch_id=<n>/``  the first file of each entity and date that has records,
* ``clock/batch_id=<n>/``     the latest arrival of any file, and
* ``alerts/batch_id=<n>/``    the gaps that became overdue with it.

A micro-batch repeated after a failure looks only at those before it and writes
its own folders again, so each gap is reported once.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.sources import landing
from shoplake.sources.schemas import ENTITIES, LANDED_FILES
from shoplake.sources.warehouse import path_exists

DAYS_TO_ARRIVE = 2
ARRIVALS = "entity string, batch_date date, arrived_at timestamp, batch_id bigint"
ALERTS = "entity string, batch_date date, due_at timestamp, batch_id bigint"
_DAY = 86_400_000_000


def _due_at(batch_date: Column) -> Column:
    """Midnight UTC, ``DAYS_TO_ARRIVE`` days after a date."""
    return F.timestamp_micros((F.unix_date(batch_date).cast("long") + DAYS_TO_ARRIVE) * _DAY)


def first_arrivals(landed: DataFrame) -> DataFrame:
    """(entity, batch_date, arrived_at): the earliest file with at least one record, loaded or rejected."""
    with_records = reduce(DataFrame.union, [landing.parse_entity(landed, entity).select("file_path").distinct() for entity in ENTITIES])
    dated = landing.route(landed).where("routed and batch_date is not null").select("file_path", "entity", "batch_date", "arrived_at")
    return dated.join(with_records, "file_path", "left_semi").groupBy("entity", "batch_date").agg(F.min("arrived_at").alias("arrived_at"))


def overdue(arrivals: DataFrame, clock: int) -> DataFrame:
    """(entity, batch_date, due_at): dates due up to ``clock`` (microseconds) without a file in time.

    Each entity owes a file for every date from its own first one on.
    """
    first = arrivals.groupBy("entity", "batch_date").agg(F.min("arrived_at").alias("arrived_at"))
    last = F.date_from_unix_date(F.lit(clock // _DAY - DAYS_TO_ARRIVE))
    starts = first.groupBy("entity").agg(F.min("batch_date").alias("start")).where(F.col("start") <= last)
    owed = starts.select("entity", F.explode(F.sequence("start", last)).alias("batch_date"))
    in_time = first.where(F.col("arrived_at") <= _due_at(F.col("batch_date")))
    return owed.join(in_time, ["entity", "batch_date"], "left_anti").withColumn("due_at", _due_at(F.col("batch_date")))


def _kept(spark: SparkSession, root: str, part: str, schema: str) -> DataFrame:
    path = f"{root}/missing_files/{part}"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def watch_for_missing_files(spark: SparkSession, source: str, root: str, files_per_trigger: int = 1000, every: str | None = None) -> StreamingQuery:
    """Start to watch the log of landed files in ``source``.

    With ``every`` (such as ``"1 minute"``) the query looks for new entries at that
    interval until it is stopped; without, it stops when none waits.
    """
    base = f"{root}/missing_files"

    def write(batch: DataFrame, batch_id: int) -> None:
        landed = batch.persist(StorageLevel.MEMORY_AND_DISK)
        landed.agg(F.max(F.unix_micros("arrived_at")).alias("latest")).write.mode("overwrite").parquet(f"{base}/clock/batch_id={batch_id}")
        first_arrivals(landed).coalesce(1).write.mode("overwrite").parquet(f"{base}/arrivals/batch_id={batch_id}")
        landed.unpersist()
        clock = _clock(spark, root, batch_id)
        if clock is not None:
            # A file that arrives exactly when it is due may come with the next micro-batch.
            gaps = overdue(_kept(spark, root, "arrivals", ARRIVALS).where(F.col("batch_id") <= batch_id), clock - 1)
            earlier = _kept(spark, root, "alerts", ALERTS).where(F.col("batch_id") < batch_id)
            new = gaps.join(earlier, ["entity", "batch_date"], "left_anti")
            new.coalesce(1).write.mode("overwrite").parquet(f"{base}/alerts/batch_id={batch_id}")

    log = spark.readStream.schema(LANDED_FILES).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    writer = log.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/_checkpoints/missing_files")
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def _clock(spark: SparkSession, root: str, batch_id: int | None = None) -> int | None:
    ticks = _kept(spark, root, "clock", "latest bigint, batch_id bigint")
    return (ticks if batch_id is None else ticks.where(F.col("batch_id") <= batch_id)).agg(F.max("latest")).first()[0]


def missing_files(spark: SparkSession, root: str) -> DataFrame:
    """Every gap so far: (entity, batch_date, due_at, arrived_at), where the file may have come late or not at all."""
    arrivals, alerts = _kept(spark, root, "arrivals", ARRIVALS), _kept(spark, root, "alerts", ALERTS).drop("batch_id")
    clock = _clock(spark, root)
    if clock is not None:
        alerts = alerts.unionByName(overdue(arrivals, clock)).distinct()
    first = arrivals.groupBy("entity", "batch_date").agg(F.min("arrived_at").alias("arrived_at"))
    return alerts.join(first, ["entity", "batch_date"], "left").select("entity", "batch_date", "due_at", "arrived_at")
