"""Metrics of a log stream whose rules change while it runs, or while it is stopped.

A log counts under the rules in force at its own time. Clocks differ and jobs
stop, so a log can arrive before the rules of its time have been polled. Such a
log is *open*: judging it by the latest rules known would make the result depend on
when the job ran. Open logs are held back until a poll as late as they are is in.

Holding a log back leaves a second question open. A matched log moves the
watermark, so whether a log that arrived after an open one was late can depend on
it. Two watermarks bound the answer: one of the logs that surely matched, and one
that also counts the open logs. Logs that are late by both or on time by both are
settled at once; those in between are held back too. Each micro-batch starts with
the logs held by the one before it, so the final sums are the same wherever the
job was stopped.

Readers don't wait: :func:`current_metrics` adds what the held logs give under the
rules known by now. How many logs are held follows from how far polls lag behind
logs. A log dated far ahead stays open until its time comes, and holds back later
logs that it could make late.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rollwise.functions import rules as R
from rollwise.operators import fanout, ordered, rollup
from rollwise.plans import log_metrics, rule_versions
from rollwise.sources import messages as M
from rollwise.sources.tables import spread_small_input
from rollwise.streaming import metric_table
from rollwise.streaming.runner import batch_path, read_batches_before, run_available, store_batch, write_batch

ORDER = ["broker_ts", "kafka_partition", "kafka_offset"]
POSITION = ORDER[1:]
# ``seen_before``: latest time of the surely matched logs that had arrived before;
# ``reported``: the pairs set aside for this log have been written.
HELD_COLUMNS = [*ORDER, "date_time", "content", "seen_before", "reported"]


class KnownRules(NamedTuple):
    """The versioned rules of some polls and the time of the last poll (None without polls)."""

    rules: DataFrame
    until: datetime | None


def known_rules(spark: SparkSession, polls: DataFrame) -> KnownRules:
    """What ``polls`` tell about the rules, worked out once for all that use it."""
    return KnownRules(rule_versions.rules_of_polls(spark, polls), polls.agg(F.max("fetched_at")).first()[0])


def matched_pairs(logs: DataFrame, known: KnownRules, final: bool = False) -> tuple[DataFrame, DataFrame]:
    """Pairs of logs and the rules of their time, and the logs that are still open.

    With ``final``, no log is open: the last rules known hold for all later time.
    """
    if final:
        return fanout.candidate_pairs_versioned(logs, known.rules), logs.limit(0)
    settled = F.coalesce(F.col("date_time") < F.lit(known.until).cast("timestamp"), F.lit(False))
    return fanout.candidate_pairs_versioned(logs.where(settled), known.rules), logs.where(~settled)


def arrivals(counted: DataFrame, open_logs: DataFrame) -> DataFrame:
    """Matched and open logs without their content; ``sure`` is the time of a matched one."""
    columns = [*ORDER, "date_time", "seen_before"]
    matched = counted.select(*columns).dropDuplicates(POSITION).withColumn("sure", F.col("date_time"))
    return matched.unionByName(open_logs.select(*columns, F.lit(None).cast("timestamp").alias("sure")))


def lateness(logs: DataFrame, lateness_seconds: int) -> DataFrame:
    """The :func:`arrivals` with ``late``: true, false, or null while it is not certain."""
    traced = ordered.prefix_maxima_before(logs, ORDER, {"_sure_seen": "sure", "_maybe_seen": "date_time"})
    minute_end = F.timestamp_millis(R.minute_start_ms(F.col("date_time")) + F.lit(60000))

    def behind(seen: str):
        watermark = F.greatest(seen, "seen_before") - F.make_interval(secs=F.lit(lateness_seconds))
        return F.coalesce(minute_end <= watermark, F.lit(False))

    late = F.when(F.col("sure").isNull(), F.lit(None)).when(behind("_sure_seen"), True).when(~behind("_maybe_seen"), False)
    return traced.select(
        *POSITION,
        F.greatest("_sure_seen", "seen_before").alias("seen_before"),
        F.col("sure").isNotNull().alias("reported"),
        late.alias("late"),
    )


def left_out(judged: DataFrame) -> DataFrame:
    """Logs that don't count now: the late ones and those that are not certain yet."""
    return judged.where(F.coalesce("late", F.lit(True)))


def _metrics(counted: DataFrame, without: DataFrame) -> DataFrame:
    # A log without a position can't be told from others, so it never counts.
    kept = counted.dropna(subset=POSITION).join(without.select(*POSITION), POSITION, "left_anti")
    return rollup.period_rollup(rollup.minute_buckets(kept)).select(*log_metrics.METRIC_COLUMNS)


def run_metrics(
    spark: SparkSession,
    messages: DataFrame,
    known: Callable[[], KnownRules],
    out: str,
    checkpoint: str,
    lateness_seconds: int = 60,
) -> None:
    """Add the metrics of the messages that have arrived to the table in ``out``.

    ``messages`` is a stream of raw messages in order of arrival. ``known`` gives the
    rules of the polls received so far and is called for every micro-batch. Run it again
    with the same folders to go on. Unusable messages are written to
    ``out``/quarantine and pairs with unreadable values to ``out``/rejects.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = M.parse_messages(spread_small_input(spark, batch))
        parsed = store_batch(M.to_store(parsed), f"{out}/parsed", batch_id)
        write_batch(M.rejected_messages(parsed), f"{out}/quarantine", batch_id)
        earlier = read_batches_before(spark, f"{out}/seen", batch_id)
        seen = earlier and earlier.agg(F.max("seen")).first()[0]
        logs = parsed.where(F.col("reason").isNull()).select(
            *HELD_COLUMNS[:-2], F.lit(seen).cast("timestamp").alias("seen_before"), F.lit(False).alias("reported")
        )
        if batch_id:
            logs = logs.unionByName(spark.read.parquet(batch_path(f"{out}/held", batch_id - 1)))
        settle(logs, seen, batch_id)

    def settle(logs: DataFrame, seen, batch_id: int) -> None:
        pairs, open_logs = matched_pairs(logs, known())
        # Pairs are many, so they are stored without the log they come from, and their
        # latest time is noted on the way.
        pairs = fanout.measured_pairs(pairs).drop("content", "groupby", "filters", "version_from")
        latest = Observation()
        pairs = pairs.observe(latest, F.max(F.when(F.col("reason").isNull(), F.col("date_time"))).alias("time"))
        pairs = store_batch(pairs, f"{out}/pairs", batch_id)
        times = [F.lit(time).cast("timestamp") for time in (latest.get["time"], seen)]
        write_batch(spark.range(1).coalesce(1).select(F.greatest(*times).alias("seen")), f"{out}/seen", batch_id)
        set_aside = pairs.where(F.col("reason").isNotNull() & ~F.col("reported"))
        write_batch(set_aside.select(*POSITION, "rule_id", "reason"), f"{out}/rejects", batch_id)
        counted = pairs.where(F.col("reason").isNull())
        judged = lateness(store_batch(arrivals(counted, open_logs), f"{out}/arrivals", batch_id), lateness_seconds)
        # A table of their own, so that its size is known: while it is small, it is sent to
        # the logs and pairs, which then need no shuffle.
        without = store_batch(left_out(judged), f"{out}/left_out", batch_id)
        uncertain = without.where(F.col("late").isNull()).drop("late").dropDuplicates(POSITION)
        held = logs.drop("seen_before", "reported").join(uncertain, POSITION)
        write_batch(held.select(*HELD_COLUMNS), f"{out}/held", batch_id)
        # Last, as readers take the held logs of the last batch that has metrics.
        metric_table.add(spark, f"{out}/metrics", batch_id, _metrics(counted, without))

    run_available(messages.writeStream.foreachBatch(handle), checkpoint)


def current_metrics(spark: SparkSession, known: KnownRules, out: str, lateness_seconds: int = 60) -> DataFrame:
    """All metrics so far; logs still held count under the rules known by now."""
    stored = metric_table.read(spark, f"{out}/metrics", log_metrics.METRIC_SCHEMA)
    batches = metric_table.next_batch(spark, f"{out}/metrics")
    if not batches:
        return stored
    held = spark.read.parquet(batch_path(f"{out}/held", batches - 1))
    if held.isEmpty():
        return stored
    pairs, open_logs = matched_pairs(held, known, final=True)
    counted = fanout.counted_pairs(pairs)
    without = left_out(lateness(arrivals(counted, open_logs), lateness_seconds))
    return rollup.merge_buckets(stored, _metrics(counted, without))
