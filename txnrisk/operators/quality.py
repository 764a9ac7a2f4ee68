"""Data-quality controls: configured row rules, failed rows, the layer gate,
key uniqueness, referential integrity and daily volume.

Rules are configuration (a few dozen rows), read once on the driver and turned
into column predicates. A layer's rules are then evaluated together in one
aggregate over the layer, so each layer is scanned once whatever the number
of rules.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.numeric import percentage_2dp
from txnrisk.functions.text import trim_spaces

# Layers in pipeline order.
LAYERS = ["raw", "staging", "profile", "fact"]


@dataclass(frozen=True)
class Rule:
    rule_id: str
    layer: str
    column_name: str
    kind: str
    min_value: float | None = None
    max_value: float | None = None
    allowed: tuple | None = None
    severity: str = "error"


class QualityGateError(RuntimeError):
    """An error-level rule failed; the next layer must not be built."""


def load_rules(rules: DataFrame) -> list[Rule]:
    """Read the rule configuration (a small table) on the driver."""
    out = []
    for r in rules.orderBy("rule_id").collect():
        allowed = tuple(r["allowed"]) if r["allowed"] is not None else None
        out.append(
            Rule(r["rule_id"], r["layer"], r["column_name"], r["kind"], r["min_value"], r["max_value"], allowed, r["severity"])
        )
    return out


def failure(rule: Rule) -> Column:
    """Never-null predicate: true when a row breaks the rule.

    not_null fails nulls; range fails values outside [min, max] (a null bound
    is open); in_set fails values not exactly in the set; length fails text
    whose character count lies outside [min, max]. Apart from not_null, a null
    value passes.
    """
    c = F.col(rule.column_name)
    if rule.kind == "not_null":
        return c.isNull()
    if rule.kind == "range":
        cond = F.lit(False)
        if rule.min_value is not None:
            cond = cond | (c.cast("double") < F.lit(float(rule.min_value)))
        if rule.max_value is not None:
            cond = cond | (c.cast("double") > F.lit(float(rule.max_value)))
        return F.coalesce(cond, F.lit(False))
    if rule.kind == "in_set":
        return F.coalesce(~c.isin(*(rule.allowed or ())), F.lit(False))
    if rule.kind == "length":
        n = F.char_length(c.cast("string"))
        cond = F.lit(False)
        if rule.min_value is not None:
            cond = cond | (n < F.lit(float(rule.min_value)))
        if rule.max_value is not None:
            cond = cond | (n > F.lit(float(rule.max_value)))
        return F.coalesce(cond, F.lit(False))
    raise ValueError(f"unknown rule kind {rule.kind!r}")


_RESULT_SCHEMA = (
    "rule_id string, layer string, column_name string, kind string, severity string, "
    "rows_checked bigint, rows_failed bigint, passed boolean"
)


def evaluate(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows checked, rows failed and a verdict per rule, for rules on one
    layer, in a single aggregate over ``df``."""
    spark = df.sparkSession
    if not rules:
        return spark.createDataFrame([], _RESULT_SCHEMA)
    counts = df.agg(
        F.count(F.lit(1)).alias("rows_checked"),
        *[F.count_if(failure(r)).alias(f"f{i}") for i, r in enumerate(rules)],
    )
    meta = F.array(
        *[
            F.struct(
                F.lit(r.rule_id).alias("rule_id"),
                F.lit(r.layer).alias("layer"),
                F.lit(r.column_name).alias("column_name"),
                F.lit(r.kind).alias("kind"),
                F.lit(r.severity).alias("severity"),
                F.col(f"f{i}").alias("rows_failed"),
            )
            for i, r in enumerate(rules)
        ]
    )
    exploded = counts.select("rows_checked", F.inline(meta))
    return exploded.select(
        "rule_id",
        "layer",
        "column_name",
        "kind",
        "severity",
        F.col("rows_checked").cast("bigint"),
        F.col("rows_failed").cast("bigint"),
        (F.col("rows_failed") == 0).alias("passed"),
    )


def evaluate_layers(layers: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """``evaluate`` for every layer given, unioned."""
    results = [evaluate(df, [r for r in rules if r.layer == name]) for name, df in layers.items()]
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def failures(df: DataFrame, rules: list[Rule], id_columns: tuple[str, ...] = ("id", "entity_id", "transaction_date")) -> DataFrame:
    """One row per (input row, broken rule): the rule, the row's ids and the
    checked value as text. A row breaking two rules appears twice; without
    rules there is none."""
    hits = F.array_compact(
        F.array(
            *[
                F.when(
                    failure(r),
                    F.struct(
                        F.lit(r.rule_id).alias("rule_id"),
                        F.lit(r.severity).alias("severity"),
                        F.lit(r.column_name).alias("column_name"),
                        F.col(r.column_name).cast("string").alias("failed_value"),
                    ),
                )
                for r in rules
            ]
        ).cast("array<struct<rule_id:string, severity:string, column_name:string, failed_value:string>>")
    )
    exploded = df.select(*id_columns, F.explode(hits).alias("hit"))
    return exploded.select("hit.rule_id", "hit.severity", *id_columns, "hit.column_name", "hit.failed_value")


def summarize(results: DataFrame, layers: list[str] = LAYERS) -> DataFrame:
    """Per layer, in pipeline order: rules, rules passed, pass rate, error
    failures, and ``proceed`` (no error failure in this or an earlier layer).
    A layer without rules has 0 rules and a null pass rate."""
    spark = results.sparkSession
    order = spark.createDataFrame([(i, name) for i, name in enumerate(layers)], "layer_order int, layer string")
    agg = results.groupBy("layer").agg(
        F.count(F.lit(1)).alias("rules"),
        F.count_if("passed").alias("rules_passed"),
        F.count_if(~F.col("passed") & (F.col("severity") == "error")).alias("error_failures"),
    )
    joined = order.join(agg, on="layer", how="left").select(
        "layer_order",
        "layer",
        F.coalesce("rules", F.lit(0)).cast("bigint").alias("rules"),
        F.coalesce("rules_passed", F.lit(0)).cast("bigint").alias("rules_passed"),
        F.coalesce("error_failures", F.lit(0)).cast("bigint").alias("error_failures"),
    )
    # Four rows: a running sum over an unpartitioned window is the simple way.
    blocked = F.sum("error_failures").over(Window.orderBy("layer_order").rowsBetween(Window.unboundedPreceding, 0))
    return joined.select(
        "layer",
        "rules",
        "rules_passed",
        F.when(F.col("rules") > 0, percentage_2dp(F.col("rules_passed"), F.col("rules"))).alias("pass_rate"),
        "error_failures",
        (blocked == 0).alias("proceed"),
        "layer_order",
    ).orderBy("layer_order").drop("layer_order")


def blocking_failures(results: DataFrame) -> list:
    """The failed error-level rules of a result set (few rows, read on the driver)."""
    return results.where(~F.col("passed") & (F.col("severity") == "error")).select("rule_id").collect()


def enforce(results: DataFrame) -> None:
    """Raise ``QualityGateError`` when an error-level rule failed."""
    failed = blocking_failures(results)
    if failed:
        raise QualityGateError("blocking rule failures: " + ", ".join(r["rule_id"] for r in failed))


def duplicate_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """Null, blank and repeated keys, comparing keys trimmed of spaces so that
    values differing only by padding collide. One row per problem key:
    ``key_value``, ``problem``, ``rows`` and ``spellings`` (distinct untrimmed
    values). Empty exactly when the key is clean."""
    agg = df.groupBy(trim_spaces(key).alias("key_value")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col(key)).alias("spellings"),
    )
    problem = (
        F.when(F.col("key_value").isNull(), F.lit("NULL"))
        .when(F.col("key_value") == F.lit(""), F.lit("BLANK"))
        .when(F.col("rows") > 1, F.lit("REPEATED"))
    )
    return agg.select("key_value", problem.alias("problem"), "rows", F.col("spellings").cast("bigint")).where(
        F.col("problem").isNotNull()
    )


def orphans(child: DataFrame, parent: DataFrame, key: str = "entity_id") -> DataFrame:
    """Child keys with no parent row, with their row counts. The child side is
    counted per key before the anti join, so a busy key ships one row."""
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("orphan_rows"))
    parents = parent.select(key).where(F.col(key).isNotNull())
    return per_key.join(parents, on=key, how="left_anti")


def volume_check(
    df: DataFrame,
    start: dt.date,
    end: dt.date,
    ts: str = "transaction_date",
    low_factor: float = 0.5,
    high_factor: float = 2.0,
) -> DataFrame:
    """Each day of ``[start, end]`` with its row count (absent days count 0),
    checked against bounds from the median daily count M over those days:
    ``floor(low_factor * M)`` to ``ceil(high_factor * M)``."""
    spark: SparkSession = df.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    counts = (
        df.where(F.col(ts).isNotNull())
        .select(F.to_date(ts).alias("day"))
        .where((F.col("day") >= F.lit(start)) & (F.col("day") <= F.lit(end)))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    daily = days.join(counts, on="day", how="left").select("day", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
    # One row per calendar day: the median over an unpartitioned window sees
    # a calendar's worth of rows, never the data itself.
    m = F.percentile(F.col("rows"), F.lit(0.5)).over(Window.partitionBy(F.lit(0)))
    bounded = daily.withColumn("m", m)
    return bounded.select(
        "day",
        "rows",
        F.floor(F.col("m") * F.lit(low_factor)).cast("bigint").alias("min_rows"),
        F.ceil(F.col("m") * F.lit(high_factor)).cast("bigint").alias("max_rows"),
    ).withColumn("passed", (F.col("rows") >= F.col("min_rows")) & (F.col("rows") <= F.col("max_rows")))
