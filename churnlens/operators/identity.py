"""Who a customer id means, and what it was called: versions over time, ids across feeds, masked copies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TRACKED = ("region", "product_tier", "monthly_recurring_revenue", "churn_ts", "is_churned")


def customer_history(conformed_customers: DataFrame) -> DataFrame:
    """Successive versions of each customer; a version begins where a tracked value changes.

    Of rows with the same customer and load time one counts, picked by an
    aggregate that Spark combines before the shuffle, so the window over a
    customer holds one row per load at most.
    """
    rows = conformed_customers.where(F.col("customer_id").isNotNull())
    best = F.max(F.struct("ingestion_run_id", *TRACKED)).alias("_row")
    loads = rows.groupBy("customer_id", "ingested_at_utc").agg(best)
    loads = loads.select("customer_id", F.col("ingested_at_utc").alias("valid_from"), *[F.col(f"_row.{c}").alias(c) for c in TRACKED])
    in_time = Window.partitionBy("customer_id").orderBy("valid_from")
    now = F.struct(*TRACKED)
    starts = loads.withColumn("_before", F.lag(now).over(in_time)).where(~now.eqNullSafe(F.col("_before")))
    return starts.select(
        "customer_id",
        F.row_number().over(in_time).alias("version"),
        *TRACKED,
        "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
    )


def customers_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The customer dimension as it stood at ``moment``."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def resolve_customer_ids(feed: DataFrame, known: DataFrame) -> DataFrame:
    """Each distinct raw ``customer_id`` of ``feed``: the known customer it means, how it matched, and its rows.

    Outer spaces never count.  An id that differs from known ones only in the
    case of A-Z means the one it fits, and is ambiguous if it fits several.
    """
    raw = feed.groupBy(F.col("customer_id").alias("raw_customer_id")).agg(F.count(F.lit(1)).alias("row_count"))
    raw = raw.withColumn("_id", F.trim("raw_customer_id")).withColumn("_folded", F.translate("_id", UPPER, LOWER))
    known = known.select(F.col("customer_id").alias("_known")).where(F.col("_known").isNotNull()).distinct()
    folded = known.groupBy(F.translate("_known", UPPER, LOWER).alias("_folded")).agg(F.count(F.lit(1)).alias("_fits"), F.min("_known").alias("_only"))
    found = raw.join(known, F.col("_id") == F.col("_known"), "left").join(folded, "_folded", "left")
    match = (
        F.when(F.col("raw_customer_id").isNull(), "missing")
        .when(F.col("_known").isNotNull(), "exact")
        .when(F.col("_fits") == 1, "case")
        .when(F.col("_fits") > 1, "ambiguous")
        .otherwise("none")
    )
    meant = F.when(match == "exact", F.col("_known")).when(match == "case", F.col("_only"))
    return found.select("raw_customer_id", meant.alias("customer_id"), match.alias("match"), "row_count")


def rekey(feed: DataFrame, resolved: DataFrame) -> DataFrame:
    """``feed`` with the resolved ``customer_id`` and, beside it, the ``raw_customer_id``; no row is lost."""
    ids = resolved.select("raw_customer_id", "customer_id").where(F.col("customer_id").isNotNull())
    rows = feed.withColumnRenamed("customer_id", "raw_customer_id").join(ids, "raw_customer_id", "left")
    return rows.select(*feed.columns, "raw_customer_id")


def pseudonym(text: Column, secret: str, kind: str) -> Column:
    """Keyed hash (HMAC-SHA-256) of ``text``; ids of another ``kind`` get other pseudonyms."""
    key = secret.encode("utf-8")
    if len(key) > 64:
        raise ValueError("the secret may have 64 bytes at most")
    inner, outer = (bytes(b ^ pad for b in key.ljust(64, b"\0")) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(F.lit(inner), F.encode(F.concat(F.lit(f"{kind}:"), text), "UTF-8")), 256))
    return F.concat(F.lit("masked-"), F.sha2(F.concat(F.lit(outer), digest), 256))


def mask_id(col: str, secret: str) -> Column:
    """The id in ``col`` replaced by its pseudonym; outer spaces, blank ids and nulls stay."""
    text, spaces = F.trim(col), lambda n: F.repeat(F.lit(" "), n.cast("int"))
    before, after = F.length(col) - F.length(F.ltrim(F.col(col))), F.length(col) - F.length(F.rtrim(F.col(col)))
    return F.when(text == "", F.col(col)).otherwise(F.concat(spaces(before), pseudonym(text, secret, col), spaces(after)))


def mask_feed(feed: DataFrame, secret: str) -> DataFrame:
    """``feed`` with its customer and subscription ids masked."""
    return feed.withColumns({c: mask_id(c, secret) for c in ("customer_id", "subscription_id") if c in feed.columns})
