"""Matching every log against every rule, and against versioned rules.

Rules are data, so matching tests each log against each rule in force. The
rule side is small and its size is checked before it is shipped to tasks:

* A static rule set up to ``MAX_COMPILED_RULES`` rules is compiled on the
  driver into plain Catalyst expressions -- one CASE/compare predicate per
  rule over the content map -- so matching runs in whole-stage generated
  code. Each log evaluates every rule in one projection (no join, no
  shuffle of the logs) and the matching pairs are exploded out.
* A larger static rule set (up to ``MAX_INLINE_RULES``) is inlined as one
  constant array evaluated with higher-order functions.
* Versioned rules are grouped into one array per version and listed under
  every hour bucket the version spans (see :mod:`rollwise.operators.asof`). Logs meet their version with an
  equi-join on the hour bucket plus the validity interval -- a broadcast
  hash join when the bucket table is within ``MAX_BROADCAST_ROWS`` rows,
  otherwise a shuffle join whose log side is salted so that a busy hour is
  spread over many tasks. Each log then evaluates only its version's rules.
* A static rule set larger than the inline bound is cut into hash chunks
  of at most that many rules; each chunk is inlined the same way and the
  per-chunk pairs are unioned.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollwise.functions import rules as R
from rollwise.operators import asof

MAX_COMPILED_RULES = 300
MAX_INLINE_RULES = 5_000
# Broadcast bound of the version table, in (bucket, rule) entries.
MAX_BROADCAST_ROWS = 200_000
SALT_BUCKETS = 32

FILTERS_TYPE = "array<struct<name:string,operation:string,value:string,num:double>>"
RULE_FIELDS = ("rule_id", "groupby", "filters", "periods")
DIMS_COL = "_pair_dim_values"


def _lit(value, dtype: str) -> Column:
    return F.lit(value).cast(dtype)


def _inline_rules(rows) -> Column:
    """One constant array<struct> holding the (prepared) rules."""
    structs = []
    for r in rows:
        filters = [
            F.struct(
                _lit(f["name"], "string").alias("name"),
                _lit(f["operation"], "string").alias("operation"),
                _lit(f["value"], "string").alias("value"),
                _lit(f["num"], "double").alias("num"),
            )
            for f in (r["filters"] or [])
        ]
        groupby = [_lit(g, "string") for g in (r["groupby"] or [])]
        periods = [_lit(p, "bigint") for p in (r["periods"] or [])]
        structs.append(
            F.struct(
                _lit(r["rule_id"], "int").alias("rule_id"),
                (F.array(*groupby) if groupby else F.array().cast("array<string>")).alias("groupby"),
                (F.array(*filters) if filters else F.array().cast(FILTERS_TYPE)).alias("filters"),
                (F.array(*periods) if periods else F.array().cast("array<bigint>")).alias("periods"),
            )
        )
    return F.array(*structs)


def _judge(logs: DataFrame, rules_col: str, mode: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Evaluate each log's rule array once; keep matching or set-aside pairs."""
    content = F.col("content")
    judged = F.transform(
        F.col(rules_col),
        lambda r: F.struct(
            r.alias("rule"),
            R.rule_verdict(content, r["filters"], mode).alias("ok"),
            R.bad_filter_value(content, r["filters"]).alias("bad"),
        ),
    )
    keep = F.filter(judged, lambda j: j["ok"] | j["bad"])
    log_cols = [c for c in logs.columns if c != rules_col]
    exploded = logs.select(*log_cols, F.explode(keep).alias("_j"))
    rule_cols = [F.col(f"_j.rule.{c}").alias(c) for c in (*RULE_FIELDS, *extra)]
    reason = R.set_aside_reason(F.col("_j.bad"), F.col("_j.ok"))
    return exploded.select(*log_cols, *rule_cols, reason.alias("reason"))


def _compiled(logs: DataFrame, rows, mode: str) -> DataFrame:
    """Evaluate rules known on the driver as generated code; keep matching or set-aside pairs."""
    content = F.col("content")
    entries = []
    for r in rows:
        filters = [f.asDict() for f in (r["filters"] or [])]
        ok = R.compiled_verdict(content, filters, mode)
        bad = R.compiled_bad_filter_value(content, filters)
        groupby = [_lit(g, "string") for g in (r["groupby"] or [])]
        periods = [_lit(p, "bigint") for p in (r["periods"] or [])]
        entry = F.struct(
            _lit(r["rule_id"], "int").alias("rule_id"),
            (F.array(*groupby) if groupby else F.array().cast("array<string>")).alias("groupby"),
            (F.array(*periods) if periods else F.array().cast("array<bigint>")).alias("periods"),
            R.compiled_dim_values(content, list(r["groupby"] or [])).alias("dim_values"),
            ok.alias("ok"),
            bad.alias("bad"),
        )
        entries.append(F.when(ok | bad, entry))
    log_cols = list(logs.columns)
    exploded = logs.select(*log_cols, F.explode(F.array_compact(F.array(*entries))).alias("_j"))
    reason = R.set_aside_reason(F.col("_j.bad"), F.col("_j.ok"))
    return exploded.select(
        *log_cols,
        F.col("_j.rule_id").alias("rule_id"),
        F.col("_j.groupby").alias("groupby"),
        F.lit(None).cast(FILTERS_TYPE).alias("filters"),
        F.col("_j.periods").alias("periods"),
        F.col("_j.dim_values").alias(DIMS_COL),
        reason.alias("reason"),
    )


def _checked_chunks(rules: DataFrame, n: int, max_rows: int) -> list[DataFrame]:
    chunks = math.ceil(n / max_rows)
    keyed = rules.withColumn("_chunk", F.pmod(F.xxhash64("rule_id"), F.lit(chunks)))
    return [keyed.where(F.col("_chunk") == i).drop("_chunk") for i in range(chunks)]


def candidate_pairs(logs: DataFrame, rules: DataFrame, mode: str = "last") -> DataFrame:
    """All (log, rule) pairs that match or are set aside, with ``reason``.

    ``logs`` needs ``date_time`` and ``content``; logs without an event time
    never match. ``rules`` needs ``rule_id, groupby, filters, periods``. The
    result keeps the log columns and the rule columns plus ``reason`` (null
    for a counted pair).
    """
    logs = logs.where(F.col("date_time").isNotNull())
    prepared = R.prepare_rules(rules.select(*RULE_FIELDS))
    # One bounded fetch both checks the size and brings a small rule set over.
    head = prepared.limit(MAX_INLINE_RULES + 1).collect()
    if len(head) <= MAX_COMPILED_RULES:
        return _compiled(R.prepare_logs(logs, R.compared_fields(head)), head, mode)
    logs = R.prepare_logs(logs)
    if len(head) <= MAX_INLINE_RULES:
        return _judge(logs.withColumn("_rules", _inline_rules(head)), "_rules", mode)
    n = prepared.count()
    parts = []
    for chunk in _checked_chunks(prepared, n, MAX_INLINE_RULES):
        parts.append(_judge(logs.withColumn("_rules", _inline_rules(chunk.collect())), "_rules", mode))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def candidate_pairs_versioned(logs: DataFrame, versions: DataFrame, mode: str = "last") -> DataFrame:
    """Like :func:`candidate_pairs`, with rules valid in ``[version_from, valid_to)``.

    ``versions`` has one row per rule per version (``version_from, valid_to,
    rule_id, groupby, filters, periods``); ``valid_to`` null means open-ended.
    A log is tested only against the rules of the version in force at its
    ``date_time``; the result also carries ``version_from``.
    """
    prepared = R.prepare_rules(versions)
    # Only fields that some version compares as a number are parsed.
    names = [
        r["name"]
        for r in prepared.select(F.explode("filters").alias("f"))
        .where(F.col("f.operation").isin(*R.ORDERED_OPS))
        .select(F.col("f.name").alias("name"))
        .distinct()
        .collect()
    ]
    logs = R.prepare_logs(logs.where(F.col("date_time").isNotNull()), [n for n in names if n is not None])
    per_version = prepared.groupBy("version_from", "valid_to").agg(
        F.collect_list(F.struct(*RULE_FIELDS, "version_from")).alias("_rules")
    )
    renamed = per_version.select(F.col("version_from").alias("_vf"), F.col("valid_to").alias("_vt"), "_rules")
    keyed, listed = asof.by_hour(logs, "date_time", renamed, "_vf", "_vt")
    in_force = (F.col("_vf") <= F.col("date_time")) & (F.col("_vt").isNull() | (F.col("date_time") < F.col("_vt")))
    entries = listed.agg(F.sum(F.size("_rules"))).first()[0] or 0
    if entries <= MAX_BROADCAST_ROWS:
        joined = keyed.join(F.broadcast(listed), "_bucket", "inner").where(in_force)
    else:
        salted_logs = keyed.withColumn("_salt", F.pmod(
                F.xxhash64("date_time", F.map_keys("content"), F.map_values("content")), F.lit(SALT_BUCKETS)
            ))
        salted_versions = listed.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))))
        joined = salted_logs.join(salted_versions, ["_bucket", "_salt"], "inner").where(in_force).drop("_salt")
    joined = joined.drop("_bucket", "_vf", "_vt")
    return _judge(joined, "_rules", mode, extra=("version_from",))


def counted_pairs(pairs: DataFrame) -> DataFrame:
    """Matched pairs that count, with their measures, dimensions and minute."""
    return measured_pairs(pairs.where(F.col("reason").isNull())).drop("reason")


def measured_pairs(pairs: DataFrame) -> DataFrame:
    """All pairs with their measures, dimensions and minute, and still with ``reason``."""
    dims = F.col(DIMS_COL) if DIMS_COL in pairs.columns else R.dim_values(F.col("content"), F.col("groupby"))
    internal = {DIMS_COL, *R.PREPARED_COLUMNS}
    return pairs.select(
        *[c for c in pairs.columns if c not in internal],
        F.col(R.MINUTE_COL).alias("minute_ms"),
        dims.alias("dim_values"),
        F.col(R.RT_COL).alias("rt"),
        F.lit(1).cast("bigint").alias("count"),
        F.col(R.SUCCESS_COL).alias("success_count"),
    )


def rejected_pairs(pairs: DataFrame, id_col: str = "event_id") -> DataFrame:
    """Set-aside pairs: the log id, the rule id and the reason."""
    return pairs.where(F.col("reason").isNotNull()).select(id_col, "rule_id", "reason")
