"""Business insights on the gold layer and governance jobs on bronze.

Payback, channel economics, discount-tier outcomes, churn drivers, triage
lists, revenue movements, activity spells, key reconciliation, run success,
repeat incidents, access audits and retention.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import parsing as P
from churnlens.operators.churn_model import MODEL_FEATURES, churn_label

UNBOUNDED = Window.unboundedPreceding


def _nan_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def cac_payback(features: DataFrame) -> DataFrame:
    """Month in which cumulative margin first exceeds acquisition cost."""
    margin = F.col("contributed_margin_monthly")
    payback = F.when(margin > 0, F.floor(F.col("acquisition_cost") / margin) + 1).cast("bigint")
    return features.select(
        "customer_id",
        "acquisition_cost",
        "contributed_margin_monthly",
        payback.alias("payback_month"),
        F.coalesce(F.col("customer_tenure_months") >= payback, F.lit(False)).alias("paid_back"),
    )


def first_promotion_channel(resolved_promotions: DataFrame) -> DataFrame:
    """Per customer: channel of the earliest dated promotion, else ``unknown``."""
    promos = resolved_promotions.where(F.col("customer_id").isNotNull())
    dated = F.when(F.col("promotion_start_ts").isNotNull(), F.struct("promotion_start_ts", "promotion_id", "promotion_channel"))
    first = promos.groupBy("customer_id").agg(F.min(dated).alias("_first"))
    return first.select("customer_id", F.coalesce(F.col("_first.promotion_channel"), F.lit("unknown")).alias("channel"))


def channel_ltv_cac(ltv: DataFrame, resolved_promotions: DataFrame) -> DataFrame:
    """Acquisition channels ranked by lifetime margin per unit of acquisition cost."""
    channels = first_promotion_channel(resolved_promotions)
    joined = ltv.join(channels, "customer_id", "left").withColumn("channel", F.coalesce("channel", F.lit("none")))
    per = joined.groupBy("channel").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("contributed_margin_ltv").alias("margin_ltv"),
        F.sum("acquisition_cost").alias("cac"),
    )
    per = per.withColumn("ltv_cac", F.when(F.col("cac") != 0, F.col("margin_ltv") / F.col("cac")))
    # One row per channel: a small table, so a global ranking window is cheap.
    rank = F.dense_rank().over(Window.orderBy(F.col("ltv_cac").desc_nulls_last()))
    return per.withColumn("channel_rank", rank.cast("int"))


def discount_tier(max_discount: Column) -> Column:
    return (
        F.when(max_discount >= 35, F.lit("deep_discount"))
        .when(max_discount >= 15, F.lit("seasonal_discount"))
        .when(max_discount > 0, F.lit("loyalty_discount"))
        .otherwise(F.lit("no_discount"))
    )


def discount_tier_outcomes(features: DataFrame) -> DataFrame:
    """Outcomes by discount tier and signup month, with tier subtotals and a grand total."""
    base = features.select(
        discount_tier(F.col("max_discount_percent")).alias("discount_tier"),
        F.date_format("signup_ts", "yyyy-MM").alias("signup_month"),
        F.col("is_churned").cast("double").alias("_churn"),
        "contributed_margin_monthly",
        (F.col("is_churned") & (F.col("customer_tenure_months") < 6)).cast("double").alias("_early"),
        "max_discount_percent",
        "customer_tenure_months",
    )
    out = base.rollup("discount_tier", "signup_month").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("customers"),
        F.avg("_churn").alias("churn_rate"),
        F.avg("contributed_margin_monthly").alias("avg_margin"),
        F.avg(F.coalesce("_early", F.lit(0.0))).alias("early_churn_share"),
        P.pearson("max_discount_percent", "customer_tenure_months").alias("_corr"),
    )
    return out.select(
        "discount_tier",
        "signup_month",
        (F.col("_gid") > 0).alias("is_subtotal"),
        "customers",
        "churn_rate",
        "avg_margin",
        "early_churn_share",
        _nan_null(F.col("_corr")).alias("discount_tenure_corr"),
    )


def churn_drivers(features: DataFrame) -> DataFrame:
    """Indicators ranked by absolute Pearson correlation with the churn label."""
    label = churn_label(F.col("state_transition"))
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in MODEL_FEATURES}
    # One pass computes every correlation; the single result row is then unpivoted.
    wide = features.agg(*[P.pearson(filled[c], label).alias(c) for c in MODEL_FEATURES])
    long = wide.unpivot([], list(MODEL_FEATURES), "indicator", "correlation")
    long = long.withColumn("correlation", _nan_null(F.col("correlation")))
    order = Window.orderBy(F.abs("correlation").desc_nulls_last(), "indicator")
    return long.withColumn("driver_rank", F.row_number().over(order).cast("int"))


def at_risk_customers(ltv: DataFrame, k: int = 100) -> DataFrame:
    """Top-k active customers by churn probability times monthly margin."""
    risk = F.col("churn_probability") * F.col("contributed_margin_monthly")
    cands = ltv.where(
        ~F.col("is_churned") & F.col("churn_probability").isNotNull() & F.col("contributed_margin_monthly").isNotNull()
    ).select("customer_id", "churn_probability", "contributed_margin_monthly", risk.alias("risk_value"))
    # orderBy + limit plans as a per-partition top-k merged on one task: k rows move, not the table.
    top = cands.orderBy(F.col("risk_value").desc(), F.col("customer_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("risk_value").desc(), F.col("customer_id").asc()))
    return top.withColumn("risk_rank", rank.cast("int"))


def access_log_audit(access_log: DataFrame, since: dt.datetime = dt.datetime(2024, 10, 1), threshold: int = 100) -> DataFrame:
    """User, action and object groups with more than ``threshold`` updates or deletes."""
    action = F.upper(F.trim("action"))
    rows = access_log.where((F.col("occurred_at") >= F.lit(since).cast("timestamp")) & action.isin("UPDATE", "DELETE"))
    grouped = rows.groupBy("user_name", action.alias("action"), "object_name").agg(
        F.count(F.lit(1)).alias("events"), F.max("occurred_at").alias("last_event_at")
    )
    return grouped.where(F.col("events") > threshold)


def erased_customers(erasure_requests: DataFrame, as_of: dt.datetime, grace_days: int = 30) -> DataFrame:
    """Trimmed ids of customers whose non-rejected erasure request is past its grace period."""
    due = F.col("requested_at") <= F.lit(as_of - dt.timedelta(days=grace_days)).cast("timestamp")
    keep = F.coalesce(F.lower(F.trim("status")) != "rejected", F.lit(True))
    return erasure_requests.where(due & keep).select(F.trim("customer_id").alias("_erased_id")).distinct()


def apply_retention(table: DataFrame, erased: DataFrame, as_of: dt.datetime, months: int = 12) -> DataFrame:
    """Rows loaded within ``months`` of ``as_of`` and not of an erased customer."""
    cutoff = F.lit(as_of).cast("timestamp") - F.make_ym_interval(F.lit(0), F.lit(months))
    recent = table.where(F.col("ingested_at_utc") >= cutoff).withColumn("_cid", F.trim("customer_id"))
    kept = recent.join(erased, recent["_cid"] == erased["_erased_id"], "left_anti")
    return kept.drop("_cid")


def retention_removals(table: DataFrame, erased: DataFrame, as_of: dt.datetime, months: int = 12) -> DataFrame:
    """Rows removed per reason: erased, or else expired (older than the window); 0 rows included."""
    cutoff = F.lit(as_of).cast("timestamp") - F.make_ym_interval(F.lit(0), F.lit(months))
    flagged = table.withColumn("_cid", F.trim("customer_id")).join(
        erased.withColumn("_hit", F.lit(True)), F.col("_cid") == F.col("_erased_id"), "left"
    )
    totals = flagged.agg(
        F.count_if(F.col("_hit")).alias("erased"),
        F.count_if(F.col("_hit").isNull() & (F.col("ingested_at_utc") < cutoff)).alias("expired"),
    )
    return totals.unpivot([], ["expired", "erased"], "reason", "count")


def hard_churn(current_billing: DataFrame, as_of: dt.datetime = dt.datetime(2024, 12, 31), gap_days: int = 30) -> DataFrame:
    """Activity spells per customer, flagged when a gap of more than ``gap_days`` follows."""
    days = current_billing.where(F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull()).select(
        "customer_id", F.to_date("invoice_ts").alias("day")
    ).distinct()
    # Per customer the window covers distinct activity days only, so its size is
    # bounded by the calendar, not by how many invoices a customer has.
    w = Window.partitionBy("customer_id").orderBy("day")
    gap = F.datediff("day", F.lag("day").over(w))
    days = days.withColumn("_new", F.when(gap.isNull() | (gap > gap_days), 1).otherwise(0))
    days = days.withColumn("_spell", F.sum("_new").over(w.rowsBetween(UNBOUNDED, 0)))
    spells = days.groupBy("customer_id", "_spell").agg(
        F.min("day").alias("spell_start"), F.max("day").alias("spell_end"), F.count(F.lit(1)).alias("active_days")
    )
    nxt = F.lead("spell_start").over(Window.partitionBy("customer_id").orderBy("_spell"))
    after = F.coalesce(nxt, F.lit(as_of.date()))
    return spells.select(
        "customer_id", "spell_start", "spell_end", "active_days", (F.datediff(after, "spell_end") > gap_days).alias("hard_churn")
    )


def mrr_movements(current_billing: DataFrame) -> DataFrame:
    """Monthly opening, new, expansion, contraction and churned revenue from invoicing.

    One pass per customer in month order (previous and next invoiced month by
    window) replaces a self-join of the customer-month table: each row adds
    its own movement at its month, and a churn at the following month when
    the customer is not invoiced then.  The window per customer spans its
    invoiced months only, which the calendar bounds.
    """
    rows = current_billing.where(
        F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull() & F.col("invoice_amount").isNotNull()
    )
    month_start = F.trunc(F.to_date("invoice_ts"), "month")
    cm = rows.groupBy("customer_id", month_start.alias("m")).agg(F.sum(F.col("invoice_amount").cast("double")).alias("amt"))
    w = Window.partitionBy("customer_id").orderBy("m")
    cm = cm.withColumn("_prev_m", F.lag("m").over(w)).withColumn("_prev_amt", F.lag("amt").over(w)).withColumn("_next_m", F.lead("m").over(w))
    cont = F.col("_prev_m") == F.add_months("m", -1)
    cur, old = F.col("amt"), F.col("_prev_amt")
    zero = F.lit(0.0)
    here = cm.select(
        "m",
        F.when(cont, old).otherwise(zero).alias("opening"),
        F.when(cont, zero).otherwise(cur).alias("new_revenue"),
        F.when(cont & (cur > old), cur - old).otherwise(zero).alias("expansion"),
        F.when(cont & (cur < old), old - cur).otherwise(zero).alias("contraction"),
        zero.alias("churned"),
        F.lit(True).alias("_invoiced"),
    )
    gone = cm.where(F.col("_next_m").isNull() | (F.col("_next_m") != F.add_months("m", 1))).select(
        F.add_months("m", 1).alias("m"), cur.alias("opening"), zero.alias("new_revenue"), zero.alias("expansion"),
        zero.alias("contraction"), cur.alias("churned"), F.lit(False).alias("_invoiced"),
    )
    measures = ["opening", "new_revenue", "expansion", "contraction", "churned"]
    per_month = here.unionByName(gone).groupBy("m").agg(*[F.sum(c).alias(c) for c in measures], F.bool_or("_invoiced").alias("_invoiced"))
    # per_month has one row per calendar month: a small table from here on.
    bounds = per_month.where("_invoiced").agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    months = bounds.select(F.explode(F.when(F.add_months("lo", 1) <= F.col("hi"), F.sequence(F.add_months("lo", 1), "hi", F.expr("interval 1 month")))).alias("m"))
    full = months.join(per_month, "m", "left").na.fill(0.0, measures)
    ok = F.col("opening") > 0
    nrr = (F.col("opening") + F.col("expansion") - F.col("contraction") - F.col("churned")) / F.col("opening")
    return full.select(
        F.date_format("m", "yyyy-MM").alias("month"),
        *measures,
        F.when(ok, nrr).alias("nrr"),
        F.when(ok, F.col("churned") / F.col("opening")).alias("gross_churn"),
    )


def key_pairs(conformed_billing: DataFrame, customer_snapshot: DataFrame) -> DataFrame:
    """Distinct keys of both sides, full-outer joined: (key, in_source, in_target)."""
    src = conformed_billing.where(F.col("customer_id").isNotNull()).select(F.trim("customer_id").alias("key")).distinct()
    tgt = customer_snapshot.select(F.trim("customer_id").alias("key")).distinct()
    return src.withColumn("in_source", F.lit(True)).join(tgt.withColumn("in_target", F.lit(True)), "key", "full_outer").na.fill(
        False, ["in_source", "in_target"]
    )


def key_reconciliation(conformed_billing: DataFrame, customer_snapshot: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Key counts on both sides, orphans, and a pass or fail at ``tolerance``."""
    pairs = key_pairs(conformed_billing, customer_snapshot)
    s, t = F.col("in_source"), F.col("in_target")
    agg = pairs.agg(
        F.count_if(s).alias("source_keys"),
        F.count_if(t).alias("target_keys"),
        F.count_if(s & t).alias("matched_keys"),
        F.count_if(s & ~t).alias("source_orphans"),
        F.count_if(t & ~s).alias("target_orphans"),
    )
    share = F.when(F.col("source_keys") > 0, F.col("source_orphans") / F.col("source_keys")).otherwise(F.lit(0.0))
    return agg.withColumn("orphan_share", share).withColumn("failed", F.col("orphan_share") > tolerance)


def orphan_keys(conformed_billing: DataFrame, customer_snapshot: DataFrame) -> DataFrame:
    """Customer keys found on one side only: ``customer_id`` and ``side``, billing or customers."""
    pairs = key_pairs(conformed_billing, customer_snapshot)
    side = F.when(F.col("in_source"), F.lit("billing")).otherwise(F.lit("customers"))
    return pairs.where(F.col("in_source") != F.col("in_target")).select(F.col("key").alias("customer_id"), side.alias("side"))


FINISHED_STATES = ("success", "failed", "upstream_failed")


def run_success_rate(dag_runs: DataFrame, target: float = 0.995, recovery_minutes: float = 5.0, window_days: int = 30) -> DataFrame:
    """Daily and rolling success rates per pipeline, with failure recovery times."""
    runs = dag_runs.dropDuplicates(["dag_id", "run_id"]).where(F.col("state").isin(*FINISHED_STATES))
    by_start = Window.partitionBy("dag_id").orderBy("start_date", "run_id")
    # The next success decides, even when its end time is unknown (recovery then unknown too).
    next_ok = F.first(F.when(F.col("state") == "success", F.struct(F.col("end_date").alias("e"))), ignorenulls=True).over(
        by_start.rowsBetween(1, Window.unboundedFollowing)
    )
    runs = runs.withColumn("_next_ok_end", next_ok["e"])
    failed = F.col("state") != "success"
    recovery = F.when(failed, (F.unix_micros("_next_ok_end") - F.unix_micros("end_date")) / 60_000_000.0)
    runs = runs.withColumn("_recovery", recovery).withColumn("run_day", F.to_date("start_date"))
    daily = runs.groupBy("dag_id", "run_day").agg(
        F.count(F.lit(1)).alias("finished"),
        F.count_if(F.col("state") == "success").alias("succeeded"),
        F.max("_recovery").alias("max_recovery_minutes"),
        F.count_if(failed).alias("_failures"),
        F.count_if(failed & F.coalesce(F.col("_recovery") <= recovery_minutes, F.lit(False))).alias("_recovered"),
    )
    day_no = F.datediff("run_day", F.lit(dt.date(1970, 1, 1)))
    rolling = Window.partitionBy("dag_id").orderBy(day_no).rangeBetween(-(window_days - 1), 0)
    daily = daily.withColumn("_rf", F.sum("finished").over(rolling)).withColumn("_rs", F.sum("succeeded").over(rolling))
    rolling_rate = F.col("_rs") / F.col("_rf")
    return daily.select(
        "dag_id",
        "run_day",
        "finished",
        "succeeded",
        (F.col("succeeded") / F.col("finished")).alias("daily_rate"),
        rolling_rate.alias("rolling_rate"),
        (rolling_rate >= target).alias("meets_target"),
        "max_recovery_minutes",
        (F.col("_recovered") == F.col("_failures")).alias("recovery_ok"),
    )


def repeat_offenders(incidents: DataFrame, min_days: int = 3, window_days: int = 7) -> DataFrame:
    """Monitors with incidents on at least ``min_days`` days within ``window_days``."""
    ids = incidents.where(F.col("id").isNotNull()).select("id", "monitor_key", "created_at").dropDuplicates(["id"])
    days = ids.select("monitor_key", F.to_date("created_at").alias("day")).distinct()
    day_no = F.datediff("day", F.lit(dt.date(1970, 1, 1)))
    w = Window.partitionBy("monitor_key").orderBy(day_no).rangeBetween(-(window_days - 1), 0)
    days = days.withColumn("_in_window", F.count(F.lit(1)).over(w))
    flagged = F.col("_in_window") >= min_days
    per = days.groupBy("monitor_key").agg(
        F.min(F.when(flagged, F.col("day"))).alias("first_flagged_day"),
        F.max("_in_window").alias("max_days_in_window"),
        F.count(F.lit(1)).alias("incident_days"),
    )
    return per.where(F.col("first_flagged_day").isNotNull())


def approx_distinct_invoicing_customers(conformed_billing: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct invoicing customers per invoice month."""
    rows = conformed_billing.where(F.col("invoice_ts").isNotNull() & F.col("customer_id").isNotNull())
    return rows.groupBy(F.date_format("invoice_ts", "yyyy-MM").alias("invoice_month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def usage_counts(current: DataFrame) -> DataFrame:
    """Invoices and discounted ones per invoice month, from one row per invoice; unreadable dates are left out."""
    month = F.date_format(P.iso_timestamp(F.col("invoice_date")), "yyyy-MM")
    rows = current.select(month.alias("invoice_month"), F.coalesce(F.col("discount_amount") > 0, F.lit(False)).alias("_disc"))
    return rows.where(F.col("invoice_month").isNotNull()).groupBy("invoice_month").agg(
        F.count(F.lit(1)).alias("invoices"), F.count_if("_disc").alias("discounted")
    )


def usage_alerts(counts: DataFrame) -> DataFrame:
    """The months that have invoices, with an alert where none is discounted."""
    return counts.where("invoices > 0").withColumn("alert", F.col("discounted") == 0)


def discount_usage(invoices: DataFrame) -> DataFrame:
    """Per invoice month: current invoices, discounted ones, and the zero-usage alert."""
    keyed = invoices.where(F.col("invoice_id").isNotNull())
    # Ties on (synced_at, load time) between different rows resolve to the greatest row.
    latest = keyed.groupBy(F.trim("invoice_id").alias("invoice_id")).agg(
        F.max(F.struct("synced_at", "ingested_at_utc", "invoice_date", "discount_amount")).alias("_r")
    )
    return usage_alerts(usage_counts(latest.select("_r.*")))
