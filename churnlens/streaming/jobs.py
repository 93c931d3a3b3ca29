"""Restartable streaming loads.

Each job runs one ``availableNow`` trigger: it processes everything that has
arrived since the checkpoint, then stops.  Progress lives in the checkpoint
folder, so stopping and restarting never loses or repeats input.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.insights import usage_alerts, usage_counts
from churnlens.sources.ingest import CUSTOMER_LANDING_SCHEMA
from churnlens.sources.keyed import KeyedTable
from churnlens.sources.versions import read_partitions, write_partitions


def incremental_ingest(
    spark: SparkSession, landing_dir: str, bronze_dir: str, checkpoint_dir: str, fmt: str = "parquet", null_value: str = ""
) -> None:
    """Append newly arrived customer landing CSV files to bronze.

    The file source records every file it has read in the checkpoint, so a
    rerun reads only new files and a file rewritten under a seen name is not
    read again.
    """
    stream = (
        spark.readStream.schema(CUSTOMER_LANDING_SCHEMA)
        .option("header", "true")
        .option("nullValue", null_value)
        .csv(landing_dir)
        .select(F.col("_metadata.file_path").alias("source_file"), *CUSTOMER_LANDING_SCHEMA.fieldNames())
    )
    query = (
        stream.writeStream.format(fmt)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(bronze_dir)
    )
    query.awaitTermination()


INVOICE_STREAM_SCHEMA = (
    "customer_id string, invoice_id string, invoice_date string, invoice_amount string, currency string, "
    "payment_status string, invoice_subtotal double, discount_amount double, invoice_total double, "
    "synced_at timestamp, ingestion_run_id string, ingested_at_utc timestamp"
)


def without_replays(rows: DataFrame, kept: DataFrame, delay: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """``rows`` less the replays: those at most ``delay`` after a row of the same invoice that was kept.

    ``kept`` has ``invoice_id`` and ``synced_at`` of the rows kept earlier.
    Which copies stay is decided on each invoice's distinct times, in order;
    rows never gather in one place, and those without an id or time all stay.
    """
    micros = int(delay.total_seconds() * 1_000_000)
    named = rows.where("invoice_id is not null and synced_at is not null")
    times = named.select("invoice_id", F.unix_micros("synced_at").alias("t"), F.lit(True).alias("new"))
    earlier = kept.select("invoice_id", F.unix_micros("synced_at").alias("t"), F.lit(False).alias("new"))
    copies = times.unionByName(earlier.join(times.select("invoice_id"), "invoice_id", "left_semi")).groupBy("invoice_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("new"), F.col("t")))).alias("new"), F.collect_set(F.when(~F.col("new"), F.col("t"))).alias("old")
    )
    # The last row kept so far decides among new ones, as they come in order; late rows also meet older ones.
    staying = F.expr(f"""aggregate(
        filter(new, t -> not exists(old, k -> t - k between 0 and {micros})), cast(array() as array<bigint>),
        (stay, t) -> if(size(stay) > 0 and t - element_at(stay, -1) <= {micros}, stay, array_append(stay, t)))""")
    stay = copies.select("invoice_id", F.explode(staying).alias("_t"))
    # By the same columns as the join after it, so that whole rows are shuffled once.
    once = named.withColumn("_t", F.unix_micros("synced_at")).dropDuplicates(["invoice_id", "_t"])
    return once.join(stay, ["invoice_id", "_t"], "left_semi").select(*rows.columns).unionByName(rows.where("invoice_id is null or synced_at is null"))


def _run_batches(stream: DataFrame, checkpoint_dir: str, handle: Callable[[DataFrame, int], None]) -> None:
    stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination()


def incremental_billing_sync(
    spark: SparkSession,
    source_dir: str,
    bronze_dir: str,
    checkpoint_dir: str,
    times_dir: str,
    delay: dt.timedelta = dt.timedelta(hours=1),
) -> None:
    """Append the billing sync stream to bronze, dropping replays within ``delay``, however late rows arrive.

    Each micro-batch is one partition ``sync_batch`` of bronze, of which readers see the last copy if the batch is
    repeated after a failure.  When each invoice was kept before is looked up in the table at ``times_dir``, of which a
    batch reads and writes only the buckets that its ids fall in; the stream itself carries no state.
    """

    def handle(batch: DataFrame, number: int) -> None:
        times = KeyedTable(batch.sparkSession, times_dir, ["invoice_id", "synced_at"], ["sync_batch"])
        named = batch.where("invoice_id is not null and synced_at is not null")
        # What a first, failed attempt at this batch stored doesn't count.
        earlier = times.read(times.touched(named))
        kept = named.limit(0) if earlier is None else earlier.where(F.col("sync_batch") < number)
        written = write_partitions(without_replays(batch, kept, delay).withColumn("sync_batch", F.lit(number)), bronze_dir, "sync_batch")
        added = batch.sparkSession.read.schema(BILLING_BRONZE).parquet(written)
        times.merge(added.where("invoice_id is not null and synced_at is not null").select("invoice_id", "synced_at", "sync_batch"))

    _run_batches(spark.readStream.schema(INVOICE_STREAM_SCHEMA).parquet(source_dir), checkpoint_dir, handle)


BILLING_BRONZE = f"{INVOICE_STREAM_SCHEMA}, sync_batch bigint"


def read_billing_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The synced invoices, with the ``sync_batch`` that brought them."""
    return read_partitions(spark, bronze_dir, "sync_batch", BILLING_BRONZE)


def discount_usage_stream(spark: SparkSession, source_dir: str, table_root: str, checkpoint_dir: str) -> DataFrame:
    """Stream invoices into a table of current versions and return discount usage per month.

    Each micro-batch is merged into the buckets of the keyed table at ``table_root`` that its invoices fall in.  The
    monthly counts are stored with the table: what those buckets held before is subtracted, what they hold now is
    added.  Merging a batch twice changes nothing, and late rows count like any others.
    """

    def table(session: SparkSession) -> KeyedTable:
        return KeyedTable(session, table_root, ["invoice_id"], ["synced_at", "ingested_at_utc"], tally=usage_counts)

    def handle(batch: DataFrame, number: int) -> None:
        versions = batch.where("invoice_id is not null").select(F.trim("invoice_id").alias("invoice_id"), "synced_at", "ingested_at_utc", "invoice_date", "discount_amount")
        table(batch.sparkSession).merge(versions)

    _run_batches(spark.readStream.schema(INVOICE_STREAM_SCHEMA).parquet(source_dir), checkpoint_dir, handle)
    return usage_alerts(table(spark).totals())
