"""Column expressions that evaluate metric rules against a log's content map.

A rule is ``rule_id int, groupby array<string>, filters array<struct<name,
operation, value>>, periods array<bigint>``. Everything here is a plain
Catalyst expression (higher-order functions over the small per-rule
arrays), so matching runs inside the JVM with no Python in the hot path.

Filter semantics:

* A filter whose field is absent from the content map, or present with a
  null value, is skipped.
* ``>``, ``<``, ``>=``, ``<=`` compare the log value and the operand as
  doubles; a comparison with NaN is false.
* ``=`` and ``!=`` compare the texts exactly.
* Any other operation is false.
* In ``last`` mode the verdict of the last applicable filter decides (and a
  rule with no applicable filter matches); in ``all`` mode every applicable
  filter must hold.

A (log, rule) pair is *set aside* -- neither matched nor counted -- when an
applicable ordered filter meets a value or operand that is not a number,
or when a matched log has a non-numeric ``rt`` or a ``status`` that is
absent or not a plain signed integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ORDERED_OPS = (">", "<", ">=", "<=")

# Text accepted as a double: optional surrounding control/space characters,
# a sign, then NaN, Infinity or a decimal number with an optional exponent
# and an optional float/double suffix letter.
NUMBER_TEXT = (
    r"^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*$"
)
# A plain signed integer: digits with an optional sign, nothing else.
PLAIN_INT_TEXT = r"^[+-]?[0-9]+\z"

UNDEFINED = "undefined"
DEFAULT_PERIODS = (60,)

REJECT_FILTER_VALUE = "non_numeric_filter_value"
REJECT_RT = "non_numeric_rt"
REJECT_STATUS = "bad_status"


def is_number_text(c: Column) -> Column:
    """True when the text parses as a double; false for null."""
    return F.coalesce(c.rlike(NUMBER_TEXT), F.lit(False))


def number_value(c: Column) -> Column:
    """The double value of a number text, null when it is not one."""
    core = F.regexp_replace(F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+$", ""), "[fFdD]$", "")
    return F.when(is_number_text(c), core.try_cast("double"))


def is_plain_int(c: Column) -> Column:
    return F.coalesce(c.rlike(PLAIN_INT_TEXT) & c.try_cast("int").isNotNull(), F.lit(False))


def content_value(content: Column, key: Column | str) -> Column:
    key_col = F.lit(key) if isinstance(key, str) else key
    return F.try_element_at(content, key_col)


NUM_MAP = "_content_num"
RT_COL = "_log_rt"
RT_BAD_COL = "_log_rt_bad"
STATUS_BAD_COL = "_log_status_bad"
SUCCESS_COL = "_log_success"
MINUTE_COL = "_log_minute_ms"
PREPARED_COLUMNS = (NUM_MAP, RT_COL, RT_BAD_COL, STATUS_BAD_COL, SUCCESS_COL, MINUTE_COL)


def prepare_logs(logs, names: list[str] | None = None):
    """Parse content values as numbers once per log (null when not one).

    Filters, measures and set-aside checks then look numbers up in this map
    instead of re-running the number pattern for every (log, rule) pair.
    With ``names`` only those fields (and ``rt``) are parsed, so long free
    texts such as user agents are never scanned.
    """
    content = F.col("content")
    if names is not None:
        keep = sorted(set(names) | {"rt"})
        content = F.map_filter(content, lambda k, _v: k.isin(*keep))
    with_numbers = logs.withColumn(NUM_MAP, F.transform_values(content, lambda _k, v: number_value(v)))
    # Measures depend on the log only: computed once here, not once per rule.
    rt = rt_text(F.col("content"))
    rt_num = F.try_element_at(F.col(NUM_MAP), F.lit("rt"))
    return with_numbers.select(
        "*",
        F.when(rt.isNull(), F.lit(0.0)).otherwise(rt_num).alias(RT_COL),
        (rt.isNotNull() & rt_num.isNull()).alias(RT_BAD_COL),
        (~is_plain_int(status_text(F.col("content")))).alias(STATUS_BAD_COL),
        success_measure(F.col("content")).alias(SUCCESS_COL),
        minute_start_ms(F.col("date_time")).alias(MINUTE_COL),
    )


def compared_fields(rules) -> list[str]:
    """Field names that ordered filters of the given rules compare as numbers."""
    return sorted(
        {f["name"] for r in rules for f in (r["filters"] or []) if f["operation"] in ORDERED_OPS and f["name"] is not None}
    )


def prepare_rules(rules):
    """Parse every filter operand as a number once per rule (field ``num``)."""
    return rules.withColumn(
        "filters",
        F.transform(
            F.coalesce(F.col("filters"), F.array().cast("array<struct<name:string,operation:string,value:string>>")),
            lambda f: F.struct(
                f["name"].alias("name"),
                f["operation"].alias("operation"),
                f["value"].alias("value"),
                number_value(f["value"]).alias("num"),
            ),
        ),
    )


def _num(f: Column) -> Column:
    return F.try_element_at(F.col(NUM_MAP), f["name"])


def filter_holds(value: Column, f: Column) -> Column:
    """Verdict of one (prepared) filter on a present, non-null value."""
    op = f["operation"]
    operand = f["value"]
    v = _num(f)
    o = f["num"]
    ordered = (
        F.when(op == ">", v > o)
        .when(op == "<", v < o)
        .when(op == ">=", v >= o)
        .when(op == "<=", v <= o)
    )
    return (
        F.when(op.isin(*ORDERED_OPS), F.coalesce(ordered & ~F.isnan(v) & ~F.isnan(o), F.lit(False)))
        .when(op == "=", value.eqNullSafe(operand))
        .when(op == "!=", ~value.eqNullSafe(operand))
        .otherwise(F.lit(False))
    )


def rule_verdict(content: Column, filters: Column, mode: str = "last") -> Column:
    """Whether the log matches the rule's (prepared) filters (see module notes)."""
    if mode == "last":
        return F.aggregate(
            filters,
            F.lit(True),
            lambda acc, f: F.when(content_value(content, f["name"]).isNull(), acc).otherwise(
                filter_holds(content_value(content, f["name"]), f)
            ),
        )
    if mode == "all":
        return F.forall(
            filters,
            lambda f: content_value(content, f["name"]).isNull()
            | filter_holds(content_value(content, f["name"]), f),
        )
    raise ValueError(f"unknown filter mode {mode!r}; use 'last' or 'all'")


def bad_filter_value(content: Column, filters: Column) -> Column:
    """An applicable ordered filter meets a value or operand that is not a number."""
    return F.exists(
        filters,
        lambda f: content_value(content, f["name"]).isNotNull()
        & f["operation"].isin(*ORDERED_OPS)
        & (_num(f).isNull() | f["num"].isNull()),
    )


def rt_text(content: Column) -> Column:
    return content_value(content, "rt")


def status_text(content: Column) -> Column:
    return content_value(content, "status")


def rt_measure(content: Column) -> Column:
    """Response time: 0 when absent or null, else its double value."""
    t = rt_text(content)
    return F.when(t.isNull(), F.lit(0.0)).otherwise(F.try_element_at(F.col(NUM_MAP), F.lit("rt")))


def success_measure(content: Column) -> Column:
    """1 when the status code is below 400, else 0."""
    return F.when(status_text(content).try_cast("int") < 400, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def set_aside_reason(bad_filter: Column, verdict: Column) -> Column:
    """Why a (log, rule) pair is not counted although it may match; null if counted.

    A non-numeric operand or value on an applicable ordered filter makes the
    verdict undefined, so such pairs are set aside whatever the other filters
    say. ``rt`` and ``status`` only matter for matched pairs. Reads the
    per-log columns added by :func:`prepare_logs`.
    """
    return (
        F.when(bad_filter, F.lit(REJECT_FILTER_VALUE))
        .when(~verdict, F.lit(None).cast("string"))
        .when(F.col(RT_BAD_COL), F.lit(REJECT_RT))
        .when(F.col(STATUS_BAD_COL), F.lit(REJECT_STATUS))
    )


def compiled_dim_values(content: Column, groupby: list[str]) -> Column:
    """Group values for a group-by list known on the driver (no lambdas)."""
    keys = list(dict.fromkeys(groupby))
    if not keys:
        return F.array().cast("array<string>")
    return F.array(*[F.coalesce(content_value(content, k), F.lit(UNDEFINED)) for k in keys])


def dim_values(content: Column, groupby: Column) -> Column:
    """Values of the distinct group-by keys in first-occurrence order."""
    return F.transform(
        F.array_distinct(F.coalesce(groupby, F.array().cast("array<string>"))),
        lambda k: F.coalesce(content_value(content, k), F.lit(UNDEFINED)),
    )


def group_values_all(content: Column, groupby: Column) -> Column:
    """Values of every group-by entry in order, repeats included."""
    return F.transform(
        F.coalesce(groupby, F.array().cast("array<string>")),
        lambda k: F.coalesce(content_value(content, k), F.lit(UNDEFINED)),
    )


def group_key(rule_id: Column, values_in_order: Column) -> Column:
    """Hex SHA-1 of the rule id followed by the group values, no separator."""
    return F.sha1(F.concat(rule_id.cast("string"), F.array_join(values_in_order, "")))


def normalized_periods(periods: Column) -> Column:
    """Distinct periods in first-occurrence order; the default when not given."""
    return F.array_distinct(
        F.coalesce(periods, F.array(*[F.lit(p).cast("bigint") for p in DEFAULT_PERIODS]))
    )


def minute_start_ms(ts: Column) -> Column:
    """Start of the event's minute in epoch milliseconds (a true floor)."""
    return F.floor(F.unix_millis(ts) / F.lit(60000)).cast("bigint") * F.lit(60000)


def _holds_compiled(content: Column, f: dict) -> Column:
    """Verdict of one filter known on the driver, as a lambda-free expression."""
    value = content_value(content, f["name"])
    op = f["operation"]
    if op in ORDERED_OPS:
        if f["num"] is None or f["num"] != f["num"]:
            return F.lit(False)
        v = F.try_element_at(F.col(NUM_MAP), F.lit(f["name"]))
        o = F.lit(float(f["num"]))
        cmp = {">": v > o, "<": v < o, ">=": v >= o, "<=": v <= o}[op]
        return F.coalesce(cmp & ~F.isnan(v), F.lit(False))
    if op == "=":
        return value.eqNullSafe(F.lit(f["value"]))
    if op == "!=":
        return ~value.eqNullSafe(F.lit(f["value"]))
    return F.lit(False)


def compiled_verdict(content: Column, filters: list[dict], mode: str = "last") -> Column:
    """The rule's verdict as plain CASE/compare expressions (whole-stage codegen)."""
    if mode == "last":
        verdict = F.lit(True)
        for f in filters:
            verdict = F.when(content_value(content, f["name"]).isNull(), verdict).otherwise(_holds_compiled(content, f))
        return verdict
    if mode == "all":
        verdict = F.lit(True)
        for f in filters:
            verdict = verdict & (content_value(content, f["name"]).isNull() | _holds_compiled(content, f))
        return verdict
    raise ValueError(f"unknown filter mode {mode!r}; use 'last' or 'all'")


def compiled_bad_filter_value(content: Column, filters: list[dict]) -> Column:
    bad = F.lit(False)
    for f in filters:
        if f["operation"] not in ORDERED_OPS:
            continue
        present = content_value(content, f["name"]).isNotNull()
        if f["num"] is None:
            bad = bad | present
        else:
            bad = bad | (present & F.try_element_at(F.col(NUM_MAP), F.lit(f["name"])).isNull())
    return bad
