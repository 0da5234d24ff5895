"""Alerting under per-sensor rules from a configuration table.

A rules table holds thresholds per sensor (or a fleet default when
``sensor_id`` is null), each effective from a time until superseded.  The
table is configuration: it does not grow with the readings, so after a size
check it is broadcast, and each reading finds its sensor's rule with a
broadcast join on ``sensor_id`` plus an effective-time range.  The defaults
are looked up by time in one small array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.functions.numeric import reproducible_mean
from thermoflow.operators.readings import classify_severity
from thermoflow.operators.windows import FEED_COLUMNS, readings_alert_feed, to_feed_shape

THRESHOLDS = ("critical_above", "high_above", "medium_above", "mean_above", "ratio_above")

# Largest rules table broadcast to every task.
MAX_BROADCAST_RULES = 100_000


def rule_intervals(rules: DataFrame) -> DataFrame:
    """Enabled rules as validity intervals ``[valid_from, valid_to)`` per
    scope (a sensor id, or null for the default).  Rules of one scope with
    the same effective time resolve to the greater rule_id."""
    cols = ["rule_id", *THRESHOLDS, "window_minutes"]
    winners = (
        rules.where(F.col("enabled"))
        .groupBy("sensor_id", "effective_from")
        .agg(F.max_by(F.struct(*cols), F.col("rule_id")).alias("_r"))
        .select("sensor_id", F.col("effective_from").alias("valid_from"),
                *[F.col("_r")[c].alias(c) for c in cols])
    )
    nxt = F.lead("valid_from").over(Window.partitionBy("sensor_id").orderBy("valid_from"))
    return winners.withColumn("valid_to", nxt)


def _bounded(df: DataFrame, n_rules: int) -> DataFrame:
    """Broadcast a table derived from the rules (it has at most one row per
    rule) when the rules table is within the broadcast bound."""
    if n_rules > MAX_BROADCAST_RULES:
        return df
    return F.broadcast(df)


def _in_force(t: Column, prefix: str) -> Column:
    return (t >= F.col(f"{prefix}valid_from")) & (
        F.col(f"{prefix}valid_to").isNull() | (t < F.col(f"{prefix}valid_to"))
    )


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])


def default_rules(intervals: DataFrame) -> Column:
    """The fleet's default rules, latest first, as one array: as many as the
    times at which the default was changed."""
    fields = ["valid_from", "rule_id", *THRESHOLDS, "window_minutes"]
    defaults = intervals.where(F.col("sensor_id").isNull())
    return defaults.select(F.sort_array(F.collect_list(F.struct(*fields)), asc=False)).scalar()


def with_default(df: DataFrame, intervals: DataFrame, t: Column) -> DataFrame:
    """Add ``d_rule``, the default rule in force at ``t``: the latest that began by then."""
    begun = F.filter("d_rules", lambda rule: rule["valid_from"] <= t)
    return df.withColumn("d_rules", default_rules(intervals)).withColumn("d_rule", F.get(begun, F.lit(0)))


def with_rule(readings: DataFrame, intervals: DataFrame, n_rules: int) -> DataFrame:
    """Attach each reading's rule (sensor rule in force, else the default in
    force) and the default in force at its event time.  Readings without
    any rule drop out."""
    specific = _bounded(_prefixed(intervals.where(F.col("sensor_id").isNotNull()), "s_"), n_rules)
    t = F.col("event_time")
    joined = with_default(readings, intervals, t).join(
        specific, (F.col("sensor_id") == F.col("s_sensor_id")) & _in_force(t, "s_"), "left"
    )
    default = F.col("d_rule")
    use_specific = F.col("s_rule_id").isNotNull()
    chosen = {
        "rule_id": F.when(use_specific, F.col("s_rule_id")).otherwise(default["rule_id"]),
        "window_minutes": F.when(use_specific, F.col("s_window_minutes")).otherwise(
            default["window_minutes"]
        ),
    }
    for c in THRESHOLDS:
        own = F.when(use_specific, F.col(f"s_{c}")).otherwise(default[c])
        chosen[f"rule_{c}"] = own
        chosen[c] = F.coalesce(own, default[c])
    out = joined.withColumns(chosen).where(F.col("rule_id").isNotNull())
    return out.drop(*[c for c in out.columns if c.startswith(("s_", "d_"))])


def rule_severity() -> Column:
    t = F.col("temperature")
    return (
        F.when(F.coalesce(t > F.col("critical_above"), F.lit(False)), "CRITICAL")
        .when(F.coalesce(t > F.col("high_above"), F.lit(False)), "HIGH")
        .when(F.coalesce(t > F.col("medium_above"), F.lit(False)), "MEDIUM")
        .otherwise("NORMAL")
    )


def alerting_windows(windows: DataFrame, intervals: DataFrame) -> DataFrame:
    """The windows whose mean or HIGH/CRITICAL share exceeds their rule's own
    thresholds (``_mean_own``, ``_ratio_own``) or, where those are null, the
    default's in force at the window start."""
    windows = with_default(windows, intervals, F.col("window_start"))
    mean_t = F.coalesce(F.col("_mean_own"), F.col("d_rule")["mean_above"])
    ratio_t = F.coalesce(F.col("_ratio_own"), F.col("d_rule")["ratio_above"])
    fires = F.coalesce(F.col("avg_temp") > mean_t, F.lit(False)) | F.coalesce(
        F.col("alert_ratio") > ratio_t, F.lit(False)
    )
    return windows.where(fires).withColumn("alert_type", F.lit("windowed_alert"))


def custom_threshold_alerts(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """The alert feed with thresholds and window sizes from ``rules``.

    Instant: every reading its rule grades HIGH or CRITICAL.  Windowed:
    readings grouped by (sensor, rule, epoch-aligned window of the rule's
    size) and kept when the mean or the HIGH/CRITICAL share exceeds the
    rule's thresholds; a null threshold inherits from the default in force
    at the window start, and one still null is never exceeded.
    """
    n_rules = rules.count()
    intervals = rule_intervals(rules)
    graded = with_rule(readings.where(F.col("event_time").isNotNull()), intervals, n_rules).withColumn(
        "severity", rule_severity()
    )
    alerting = F.col("severity").isin("CRITICAL", "HIGH")
    instant = graded.where(alerting).withColumns(
        {"alert_type": F.lit("instant_alert"), "alert_timestamp": F.col("event_timestamp")}
    )
    size = F.col("window_minutes").cast("bigint") * 60
    # Equal to unix_seconds(event_time) for these rows; reading the payload
    # field keeps both branches on the same decoded columns, so they share
    # one shuffle of the decoded records.
    sec = F.col("event_timestamp")
    windows = (
        graded.withColumns({"_ws": sec - F.pmod(sec, size), "_size": size})
        .groupBy("sensor_id", "rule_id", "_ws", "_size")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            reproducible_mean(F.col("temperature")).alias("avg_temp"),
            (F.count_if(alerting) / F.count(F.lit(1))).alias("alert_ratio"),
            F.first("rule_mean_above", ignorenulls=True).alias("_mean_own"),
            F.first("rule_ratio_above", ignorenulls=True).alias("_ratio_own"),
        )
        .withColumns(
            {
                "window_start": F.timestamp_seconds("_ws"),
                "window_end": F.timestamp_seconds(F.col("_ws") + F.col("_size")),
            }
        )
    )
    windowed = alerting_windows(windows, intervals)
    feed = to_feed_shape(instant, ("rule_id",)).unionByName(
        to_feed_shape(windowed, ("rule_id",))
    )
    return feed.select("alert_type", F.col("rule_id").cast("bigint"), *FEED_COLUMNS[1:])


def rule_coverage(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Which rule is in force for every sensor, stretch by stretch of time,
    and the rules whose sensor never sent anything (scope 'unmatched').

    A sensor follows no rule until the first one begins, then the defaults,
    and from its own first rule on its own.  Rules are configuration, so a
    sensor's own and the defaults fit in one array each.
    """
    def stretch(scope: str, rule_id: Column, valid_from: Column, valid_to: Column) -> Column:
        return F.struct(F.lit(scope).alias("scope"), rule_id.cast("bigint").alias("rule_id"),
                        valid_from.cast("timestamp").alias("valid_from"), valid_to.cast("timestamp").alias("valid_to"))

    sensors = readings.where(F.col("sensor_id").isNotNull()).select("sensor_id").distinct()
    intervals = rule_intervals(rules)
    in_order = F.sort_array(F.collect_list(F.struct("valid_from", "valid_to", "rule_id")))
    defaults = intervals.where(F.col("sensor_id").isNull()).select(in_order).scalar()
    own = intervals.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id").agg(in_order.alias("own"))
    known = sensors.join(own, "sensor_id", "left").withColumns(
        {"defaults": defaults, "own_from": F.get("own", F.lit(0))["valid_from"]})
    shared = F.filter("defaults", lambda r: F.col("own_from").isNull() | (r["valid_from"] < F.col("own_from")))
    stretches = F.concat(
        F.array(stretch("none", F.lit(None), F.lit(None),
                        F.least(F.get("defaults", F.lit(0))["valid_from"], F.col("own_from")))),
        F.transform(shared, lambda r: stretch("default", r["rule_id"], r["valid_from"],
                                              F.least(r["valid_to"], F.col("own_from")))),
        F.transform(F.coalesce("own", F.array()), lambda r: stretch("sensor", r["rule_id"], r["valid_from"], r["valid_to"])),
    )
    unmatched = rules.where(F.col("sensor_id").isNotNull()).join(sensors, "sensor_id", "left_anti").select(
        "sensor_id", stretch("unmatched", F.col("rule_id"), F.col("effective_from"), F.lit(None)).alias("s"))
    return known.select("sensor_id", F.explode(stretches).alias("s")).unionByName(unmatched).select(
        "sensor_id", "s.rule_id", "s.scope", "s.valid_from", "s.valid_to")


def threshold_impact(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Per sensor, how many alerts the stock thresholds raise, how many the
    rules table would, and which instant alerts would come or go.

    Alerts of both feeds are matched by the record that raised them; windowed
    alerts have none, so they are only counted.
    """
    timed = readings.where(F.col("event_time").isNotNull())
    key = ["sensor_id", "alert_type", "msg_partition", "msg_offset"]
    side = lambda feed, stock: feed.select(*key, F.lit(stock).alias("stock"), F.lit(1 - stock).alias("rules"))
    alerts = side(readings_alert_feed(classify_severity(timed)), 1).unionByName(
        side(custom_threshold_alerts(timed, rules), 0)
    ).groupBy(*key).agg(F.sum("stock").alias("stock"), F.sum("rules").alias("rules"))
    instant = F.col("alert_type") == "instant_alert"
    total = lambda test, column: F.sum(F.when(test, F.col(column)).otherwise(0))
    return alerts.groupBy("sensor_id").agg(
        total(instant, "stock").alias("stock_instant"),
        total(instant, "rules").alias("rules_instant"),
        total(instant & (F.col("stock") == 0), "rules").alias("added_instant"),
        total(instant & (F.col("rules") == 0), "stock").alias("removed_instant"),
        total(~instant, "stock").alias("stock_windowed"),
        total(~instant, "rules").alias("rules_windowed"),
    )
