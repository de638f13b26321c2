"""Gating and routing business records while switch polls arrive at any time.

Records and switch polls are read by one stream, so each of its micro-batches has
what arrived of both, and one checkpoint covers them. A record passes the gate if
the switch in force at its time was open. Which poll that is may be known only
later: polls can arrive after the records they govern. So every record is kept,
by the hour of its time, and a late poll decides the records of its own interval
anew:

* a new record is decided by the polls known so far;
* a new poll is in force until the next known one; the older records of that
  interval get a new decision, and only the hours it touches are read.

Decisions are appended. The last one of a record counts, so the gated output has
each passing record once and is the same however the inputs were split, mixed or
interrupted. A micro-batch that is run again replaces its own files.

Routing does not depend on the switch. Each route has an output of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.operators import asof
from rollwise.plans import business
from rollwise.streaming.runner import batch_path, read_batches_before, run_available, write_batch

RECORD_SCHEMA = "arrival_seq bigint, biz_name string, biz_id int, ts_sec bigint, attr int, data string"
POLL_COLUMNS = ("poll_id", "fetched_at", "config")


def _hour(time: Column) -> Column:
    return F.floor(F.unix_micros(time.cast("timestamp")) / F.lit(3_600_000_000))


def _decided(records: DataFrame, spans: DataFrame) -> DataFrame:
    """Records in one of the spans, with whether the switch was open."""
    timed = records.withColumn("_t", F.timestamp_seconds("ts_sec"))
    joined = asof.asof_join(timed, "_t", spans.select("fetched_at", "valid_to", "config"), "fetched_at")
    return joined.select(*business.RECORD_COLUMNS, F.col("config").isin(*business.OPEN_VALUES).alias("passes"))


def _within_hours_of(spans: DataFrame) -> Column | None:
    """Condition on ``hour`` for records that spans may hold; None if there are no spans."""
    start, end = _hour(F.col("fetched_at")), _hour(F.col("valid_to"))
    hours, open_from = spans.agg(
        F.array_distinct(F.flatten(F.collect_set(F.when(end.isNotNull(), F.sequence(start, end))))),
        F.min(F.when(end.isNull(), start)),
    ).first()
    if not hours and open_from is None:
        return None
    return F.col("hour").isin(hours) | F.coalesce(F.col("hour") >= F.lit(open_from), F.lit(False))


def gate_and_route(
    spark: SparkSession,
    records: DataFrame,
    polls: DataFrame,
    out: str,
    checkpoint: str,
    routes: Sequence[str] = business.ROUTES,
) -> None:
    """Run both streams until they have caught up; outputs are under ``out``.

    ``records`` has the columns of business records, ``polls`` those of switch
    polls; both may be any streaming source. Run it again with the same folders to
    go on with what has arrived since.
    """
    stream = records.select(*business.RECORD_COLUMNS, F.lit(True).alias("is_record")).unionByName(
        polls.select(*POLL_COLUMNS, F.lit(False).alias("is_record")), allowMissingColumns=True
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Both are stored first; everything else is read from there.
        arrived = batch.where("is_record").select(*business.RECORD_COLUMNS)
        arrived = arrived.withColumn("hour", F.coalesce(_hour(F.timestamp_seconds("ts_sec")), F.lit(0)))
        stored = batch_path(f"{out}/records", batch_id)
        arrived.write.mode("overwrite").partitionBy("hour").parquet(stored)
        write_batch(batch.where("not is_record").select(*POLL_COLUMNS), f"{out}/polls", batch_id)

        new = spark.read.schema(RECORD_SCHEMA).parquet(stored)
        for route in routes:
            write_batch(new.where(F.col("biz_id").cast("string") == route), f"{out}/route-{route}", batch_id)

        spans = asof.intervals(read_batches_before(spark, f"{out}/polls", batch_id + 1), "fetched_at", ["fetched_at", "poll_id"])
        decisions = _decided(new, spans).where("passes")
        late = spans.where((F.col("batch_id") == batch_id) & ~F.col("valid_to").eqNullSafe(F.col("fetched_at")))
        touched = _within_hours_of(late) if batch_id else None
        if touched is not None:
            older = spark.read.schema(f"{RECORD_SCHEMA}, batch_id bigint, hour bigint").parquet(f"{out}/records")
            decisions = decisions.unionByName(_decided(older.where((F.col("batch_id") < batch_id) & touched), late))
        write_batch(decisions, f"{out}/decisions", batch_id)

    run_available(stream.writeStream.foreachBatch(handle), checkpoint)


def gated_records(spark: SparkSession, out: str) -> DataFrame:
    """Records that pass the gate by the last decision on each."""
    decisions = spark.read.schema(f"{RECORD_SCHEMA}, passes boolean, batch_id bigint").parquet(f"{out}/decisions")
    last = decisions.groupBy("arrival_seq").agg(F.max_by(F.struct(*decisions.columns), "batch_id").alias("last"))
    return last.where("last.passes").select(*(f"last.{c}" for c in business.RECORD_COLUMNS))


def routed_records(spark: SparkSession, out: str, route: str) -> DataFrame:
    """Records of one route."""
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{out}/route-{route}")
