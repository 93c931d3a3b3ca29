"""Monitoring over metric, incident, error and schema tables of any number of runs.

Volume and freshness bounds, schema drift, learned thresholds, z-score
anomalies, layer health, incident triage and routing, and error roll-ups.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# --- volume and freshness -------------------------------------------------------

# (monitored table, minimum rows, maximum rows), bounds inclusive.
VOLUME_BOUNDS = [
    ("bronze_churn", 100, 10_000_000),
    ("silver_customers", 80, 10_000_000),
    ("bronze_billing", 50, 50_000_000),
    ("silver_billing", 40, 50_000_000),
    ("gold_customer_ltv", 50, 1_000_000),
    ("gold_survival_cohort_summary", 10, 100_000),
]

# (monitored table, freshness limit in minutes).
FRESHNESS_LIMITS = [("bronze_churn", 60), ("bronze_billing", 90), ("silver_customers", 120), ("silver_billing", 120)]


def volume_monitor(tables: dict[str, DataFrame], bounds=VOLUME_BOUNDS) -> DataFrame:
    """Row count of each monitored table against its bounds (empty tables included)."""
    counts = None
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("monitored_table"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    spark = counts.sparkSession
    rules = spark.createDataFrame(bounds, "monitored_table string, min_rows bigint, max_rows bigint")
    out = rules.join(counts, "monitored_table", "left").withColumn("row_count", F.coalesce("row_count", F.lit(0)).cast("bigint"))
    ok = F.col("row_count").between(F.col("min_rows"), F.col("max_rows"))
    return out.select("monitored_table", "row_count", "min_rows", "max_rows", F.when(ok, "ok").otherwise("alert").alias("status"))


def freshness_monitor(tables: dict[str, DataFrame], as_of: dt.datetime, limits=FRESHNESS_LIMITS, ts_col: str = "ingested_at_utc") -> DataFrame:
    """Age in minutes of the newest loaded row of each table, against its limit."""
    newest = None
    for name, df in tables.items():
        n = df.agg(F.max(ts_col).alias("newest_ts")).select(F.lit(name).alias("monitored_table"), "newest_ts")
        newest = n if newest is None else newest.unionByName(n)
    spark = newest.sparkSession
    rules = spark.createDataFrame(limits, "monitored_table string, limit_minutes bigint")
    out = rules.join(newest, "monitored_table", "left")
    known = F.col("newest_ts").isNotNull()
    age = F.greatest(F.lit(0), F.floor((F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("newest_ts")) / 60_000_000)).cast("bigint")
    late = F.greatest(F.lit(0).cast("bigint"), F.col("age_minutes") - F.col("limit_minutes"))
    out = out.withColumn("age_minutes", F.when(known, age)).withColumn("late_minutes", F.when(known, late))
    status = F.when(F.col("newest_ts").isNull(), "unknown").when(F.col("late_minutes") == 0, "fresh").otherwise("late")
    return out.select("monitored_table", "newest_ts", "limit_minutes", "age_minutes", "late_minutes", status.alias("status"))


# --- schema drift ---------------------------------------------------------------


def schema_drift(snapshots: DataFrame) -> DataFrame:
    """Columns added, removed or retyped between successive snapshots of each table."""
    cols = snapshots.dropDuplicates(["table_name", "snapshot_at", "column_name"]).select(
        "table_name", "snapshot_at", "column_name", "data_type"
    )
    snaps = cols.select("table_name", "snapshot_at").distinct()
    # One row per snapshot: the window covers snapshot times, not columns.
    prev = F.lag("snapshot_at").over(Window.partitionBy("table_name").orderBy("snapshot_at"))
    pairs = snaps.withColumn("previous_snapshot_at", prev).where(F.col("previous_snapshot_at").isNotNull())
    new = pairs.join(cols, ["table_name", "snapshot_at"]).select(
        "table_name", "snapshot_at", "previous_snapshot_at", "column_name", F.col("data_type").alias("new_type")
    )
    old = pairs.join(
        cols.withColumnRenamed("snapshot_at", "previous_snapshot_at"), ["table_name", "previous_snapshot_at"]
    ).select("table_name", "snapshot_at", "previous_snapshot_at", "column_name", F.col("data_type").alias("old_type"))
    both = new.join(old, ["table_name", "snapshot_at", "previous_snapshot_at", "column_name"], "full_outer")
    change = (
        F.when(F.col("old_type").isNull(), "added")
        .when(F.col("new_type").isNull(), "removed")
        .when(F.col("old_type") != F.col("new_type"), "retyped")
    )
    out = both.withColumn("change", change).where(F.col("change").isNotNull())
    return out.select("table_name", "snapshot_at", "previous_snapshot_at", "column_name", "change", "old_type", "new_type")


# --- thresholds and anomalies ----------------------------------------------------


def metric_series(metrics: DataFrame) -> DataFrame:
    """Usable points: non-null, non-NaN values, one per (monitor, observed_at)."""
    valid = metrics.where(F.col("value").isNotNull() & ~F.isnan("value"))
    first = valid.groupBy("monitor_key", "observed_at").agg(F.min(F.struct("seq", "value")).alias("_p"))
    return first.select("monitor_key", "observed_at", F.col("_p.value").alias("value"))


def learn_thresholds(metrics: DataFrame, as_of: dt.datetime, days: int = 30, z: float = 2.5, min_points: int = 10) -> DataFrame:
    """Per monitor over its recent points: mean, population deviation and a z band."""
    hi = F.lit(as_of).cast("timestamp")
    lo = F.lit(as_of - dt.timedelta(days=days)).cast("timestamp")
    recent = metrics.where((F.col("observed_at") >= lo) & (F.col("observed_at") < hi))
    stats = metric_series(recent).groupBy("monitor_key").agg(
        F.count(F.lit(1)).alias("sample_size"), F.avg("value").alias("mean_value"), F.stddev_pop("value").alias("std_value")
    )
    stats = stats.where(F.col("sample_size") >= min_points)
    return stats.select(
        "monitor_key",
        "sample_size",
        "mean_value",
        "std_value",
        F.greatest(F.lit(0.0), F.col("mean_value") - z * F.col("std_value")).alias("lower_threshold"),
        (F.col("mean_value") + z * F.col("std_value")).alias("upper_threshold"),
    )


def zscore_anomalies(metrics: DataFrame, z: float = 2.5) -> DataFrame:
    """Points whose absolute z-score against their monitor's whole series reaches ``z``."""
    series = metric_series(metrics)
    stats = series.groupBy("monitor_key").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("value").alias("_mu"), F.stddev_pop("value").alias("_sigma")
    )
    # A monitor's series grows by its fixed cadence, so this window is bounded per monitor.
    pos = F.row_number().over(Window.partitionBy("monitor_key").orderBy("observed_at")) - 1
    scored = series.withColumn("position", pos.cast("bigint")).join(stats, "monitor_key")
    zs = F.abs((F.col("value") - F.col("_mu")) / F.col("_sigma"))
    out = scored.where((F.col("_n") >= 3) & (F.col("_sigma") > 0)).withColumn("z_score", zs)
    return out.where(F.col("z_score") >= z).select("monitor_key", "position", "observed_at", "value", "z_score")


# --- layer health and incidents -------------------------------------------------


def layer_of(name: Column) -> Column:
    """Workspace and layer: the first two dot-separated parts."""
    parts = F.split(name, r"\.")
    return F.concat_ws(".", parts.getItem(0), parts.getItem(1))


def current_incidents(incidents: DataFrame) -> DataFrame:
    """The latest fetch (highest seq) of every incident with an id."""
    keyed = incidents.where(F.col("id").isNotNull())
    best = keyed.groupBy("id").agg(F.max(F.struct("seq", *[c for c in incidents.columns if c not in ("id", "seq")])).alias("_r"))
    return best.select("id", "_r.*").select(*incidents.columns)


def layer_health(metrics: DataFrame, incidents: DataFrame) -> DataFrame:
    """One status per workspace layer from open incidents and latest monitor statuses."""
    with_status = metrics.where(F.col("status").isNotNull())
    latest = with_status.groupBy("monitor_key").agg(F.max_by("status", F.struct("observed_at", "seq")).alias("status"))
    mons = latest.groupBy(layer_of(F.col("monitor_key")).alias("layer_id")).agg(
        F.bool_or(F.lower("status") == "alert").alias("_alert"), F.bool_or(F.lower("status") == "warn").alias("_warn")
    )
    open_inc = current_incidents(incidents).where(F.col("status") != "RESOLVED")
    inc = open_inc.groupBy(layer_of(F.col("table_name")).alias("layer_id")).agg(
        F.count(F.lit(1)).alias("open_incidents"), F.count_if(F.upper("severity") == "CRITICAL").alias("critical_incidents")
    )
    out = mons.join(inc, "layer_id", "left").na.fill(0, ["open_incidents", "critical_incidents"])
    status = (
        F.when(F.col("critical_incidents") > 0, "critical").when(F.col("_alert"), "degraded").when(F.col("_warn"), "check_failed").otherwise("healthy")
    )
    return out.select("layer_id", "open_incidents", "critical_incidents", status.alias("status"))


def health_summary(health: DataFrame) -> DataFrame:
    """Healthy layers, degraded layers (critical included) and critical incidents."""
    return health.agg(
        F.count_if(F.col("status") == "healthy").alias("healthy_layers"),
        F.count_if(F.col("status").isin("degraded", "critical")).alias("degraded_layers"),
        F.coalesce(F.sum("critical_incidents"), F.lit(0)).cast("bigint").alias("critical_incidents"),
    )


def layer_incidents(incidents: DataFrame, layer: str = "gold", status: str = "OPEN", limit: int | None = 100) -> DataFrame:
    """Open incidents of one layer's tables, newest first, ranked per table."""
    cur = current_incidents(incidents).where((F.col("layer") == layer) & (F.col("status") == status))
    rank = F.row_number().over(Window.partitionBy("table_name").orderBy(F.col("created_at").desc(), F.col("id")))
    out = cur.withColumn("rank", rank.cast("int"))
    if limit is not None:
        out = out.where(F.col("rank") <= limit)
    return out.select("table_name", "id", "rank", "created_at", "severity", "type")


SUPPORTED_INCIDENT_TYPES = ("VOLUME", "FRESHNESS", "SCHEMA")
TRIAGE_OUTCOMES = ["auto_resolved", "escalated", "recommended", "unsupported", "skipped", "processed"]


def incident_triage(incidents: DataFrame) -> DataFrame:
    """Totals per triage outcome over open incidents, skipped rows and everything processed."""
    spark = incidents.sparkSession
    skipped = incidents.where(F.col("id").isNull()).agg(F.count(F.lit(1)).alias("incident_count")).select(
        F.lit("skipped").alias("outcome"), "incident_count"
    )
    cur = current_incidents(incidents).where(F.col("status").isin("OPEN", "ACKNOWLEDGED"))
    t = F.upper(F.trim("type"))
    s = F.upper(F.trim("severity"))
    outcome = (
        F.when(~F.coalesce(t.isin(*SUPPORTED_INCIDENT_TYPES), F.lit(False)), "unsupported")
        .when(s == "LOW", "auto_resolved")
        .when(s.isin("HIGH", "CRITICAL"), "escalated")
        .otherwise("recommended")
    )
    counted = cur.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("incident_count")).unionByName(skipped)
    processed = counted.agg(F.lit("processed").alias("outcome"), F.sum("incident_count").alias("incident_count"))
    allrows = counted.unionByName(processed)
    names = spark.createDataFrame([(o,) for o in TRIAGE_OUTCOMES], "outcome string")
    return names.join(allrows, "outcome", "left").select("outcome", F.coalesce("incident_count", F.lit(0)).cast("bigint").alias("incident_count"))


# What to do first about an incident of each type.
FIRST_STEPS = {
    "FRESHNESS": "Start the load again and ask the source why its data is late.",
    "VOLUME": "Compare the loaded rows with the source and look for lost or doubled ones.",
    "SCHEMA": "Hold back this table until its changed columns are agreed.",
}


def remediate_incidents(incidents: DataFrame) -> DataFrame:
    """Outcome of every open incident, with advice and a runbook where people must act."""
    cur = current_incidents(incidents).where(F.col("status").isin("OPEN", "ACKNOWLEDGED"))
    kind = F.coalesce(F.upper(F.trim("type")), F.lit("UNKNOWN"))
    severity = F.coalesce(F.upper(F.trim("severity")), F.lit("MEDIUM"))
    out = cur.select("id", "layer", kind.alias("type"), severity.alias("severity"), "status")
    outcome = (
        F.when(~F.col("type").isin(*SUPPORTED_INCIDENT_TYPES), "unsupported")
        .when(F.col("severity") == "LOW", "auto_resolved")
        .when(F.col("severity").isin("HIGH", "CRITICAL"), "escalated")
        .otherwise("recommended")
    )
    out = out.withColumn("outcome", outcome)
    acted = F.col("outcome").isin("escalated", "recommended")
    advice = F.coalesce(*[F.when(F.col("type") == t, F.lit(text)) for t, text in FIRST_STEPS.items()])
    return out.select(
        "id",
        "layer",
        "type",
        "severity",
        "outcome",
        F.when(F.col("outcome") == "auto_resolved", "RESOLVED").otherwise(F.col("status")).alias("new_status"),
        F.when(acted, F.when(F.col("layer").isin("bronze", "silver", "gold"), F.col("layer")).otherwise("default")).alias("runbook"),
        F.when(acted, advice).alias("advice"),
    )


# Severity of monitored tables; others are low.
TABLE_SEVERITY = {
    "bronze.churn": "high",
    "bronze.billing": "high",
    "gold.customer_ltv": "high",
    "silver.customers": "medium",
    "gold.survival_cohort_summary": "medium",
}
# By severity: share of rows that may be missing, minutes that data may be late, and minutes until each is escalated.
ALERT_LIMITS = {"high": (0.20, 30, 30, 15), "medium": (0.30, 120, 60, 60), "low": (0.50, 240, 120, 120)}
EXPECTED_MINUTES = {"bronze.billing": 90, "bronze": 60, "silver": 120, "gold": 180}
DAY_MICROS = 86_400_000_000


def monitor_alerts(metrics: DataFrame, days: int = 14, least_points: int = 10) -> DataFrame:
    """Points with too few rows against the days before them, or with data later than its table allows."""
    parts = F.split("monitor_key", r"\.")
    points = metrics.where(F.col("value").isNotNull() & ~F.isnan("value") & parts.getItem(3).isin("row_count", "freshness_minutes"))
    points = points.groupBy("monitor_key", "observed_at").agg(F.max_by("value", "seq").alias("value"))
    table, layer, metric = F.concat_ws(".", parts.getItem(1), parts.getItem(2)), parts.getItem(1), parts.getItem(3)

    def lookup(values: dict, key: Column) -> Column:
        return F.coalesce(*[F.when(key == k, F.lit(v)) for k, v in values.items()])

    points = points.withColumn("severity", F.coalesce(lookup(TABLE_SEVERITY, table), F.lit("low")))
    before = Window.partitionBy("monitor_key").orderBy(F.unix_micros("observed_at")).rangeBetween(-days * DAY_MICROS, -1)
    mean = F.when(F.count("value").over(before) >= least_points, F.avg("value").over(before))
    rows = metric == "row_count"
    minutes = F.coalesce(lookup(EXPECTED_MINUTES, table), lookup(EXPECTED_MINUTES, layer)).cast("double")
    points = points.withColumn("expected", F.when(rows, F.when(mean > 0, mean)).otherwise(minutes))
    points = points.withColumn("deviation", F.when(rows, 1 - F.col("value") / F.col("expected")).otherwise(F.col("value") - F.col("expected")))

    def limit(of_rows: int, of_minutes: int) -> Column:
        pick = [lookup({s: v[i] for s, v in ALERT_LIMITS.items()}, F.col("severity")) for i in (of_rows, of_minutes)]
        return F.when(rows, pick[0]).otherwise(pick[1])

    alerts = points.where(F.col("deviation") > limit(0, 1))
    return alerts.select("monitor_key", "observed_at", "severity", "value", "expected", "deviation", limit(2, 3).cast("int").alias("escalate_after_minutes"))


# Minutes unresolved before escalation, by layer: (HIGH or CRITICAL, MEDIUM).
ESCALATION_MINUTES = {"bronze": (15, 60), "silver": (60, 120), "gold": (30, 120)}


def incident_routing(incidents: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Channel, paging and escalation of every unresolved incident."""
    cur = current_incidents(incidents).where(F.col("status") != "RESOLVED")
    sev = F.coalesce(F.upper("severity"), F.lit("MEDIUM"))
    age = F.floor((F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("created_at")) / 60_000_000).cast("bigint")
    limit = F.lit(None).cast("bigint")
    for layer, (urgent, medium) in ESCALATION_MINUTES.items():
        limit = F.when((F.col("layer") == layer) & sev.isin("HIGH", "CRITICAL"), F.lit(urgent)).when(
            (F.col("layer") == layer) & (sev == "MEDIUM"), F.lit(medium)
        ).otherwise(limit)
    out = cur.select("id", "layer", sev.alias("severity"), age.alias("age_minutes"), limit.alias("_limit"))
    return out.select(
        "id",
        "layer",
        "severity",
        F.when(F.col("severity") == "CRITICAL", "critical").otherwise("alerts").alias("channel"),
        (F.col("severity") == "CRITICAL").alias("page"),
        "age_minutes",
        F.coalesce(F.col("age_minutes") >= F.col("_limit"), F.lit(False)).alias("escalate"),
    )


ESCALATING_ERRORS = ("retry_exhausted", "timeout", "critical")


def error_rollup(errors: DataFrame) -> DataFrame:
    """Errors per pipeline and run date, their types, and whether to escalate."""
    t = F.lower("error_type")
    return errors.groupBy("dag_id", F.substring("execution_date", 1, 10).alias("run_date")).agg(
        F.count(F.lit(1)).alias("error_count"),
        F.sort_array(F.collect_list(t)).alias("error_types"),
        F.coalesce(F.bool_or(t.isin(*ESCALATING_ERRORS)), F.lit(False)).alias("escalate"),
    )
