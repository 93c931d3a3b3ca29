"""Mix sources to target weights by Poisson replication.

A source whose share of the corpus should double is seen twice per document on
average.  Each document draws its own number of copies from a Poisson law with
its source's rate as mean, by inverting the law at a hash of the document, so
a rerun draws the same and no document waits for another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.session import materialize

MAX_BROADCAST_SOURCES = 50_000
LARGEST_RATE = 200.0  # higher rates are drawn as a sum, as exp(-rate) would round to 0


def tempered_weights(docs: DataFrame, exponent: float = 0.5, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Target weight of each source: its size in bytes to the power ``exponent``."""
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(F.octet_length(text_col)).alias("size"))
    return sizes.select("source", F.pow(F.coalesce("size", F.lit(0)).cast("double"), F.lit(exponent)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame, passes: float = 1.0, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Copies per document that bring each source to its weight, and the table of the Poisson law.

    ``passes`` is the size of the mix in corpus sizes.  Sources without a
    weight get rate 0; a source without any text keeps rate 1.
    """
    sizes = docs.groupBy(F.col(source_col).alias("_source")).agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0)).alias("size"))
    weights = weights.groupBy(F.col("source").alias("_weighted")).agg(F.sum("weight").alias("weight"))
    known = materialize(sizes.join(weights, F.col("_source").eqNullSafe(F.col("_weighted")), "left").drop("_weighted"), "mix-sizes")
    total = known.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    share = F.coalesce("weight", F.lit(0.0)) / F.lit(total["weight"] or 1.0)
    rate = F.when(F.col("size") == 0, 1.0).otherwise(share * F.lit(float(total["size"] or 0)) * passes / F.col("size"))
    parts = F.greatest(F.lit(1), F.ceil(rate / LARGEST_RATE)).cast("int")
    rates = known.select("_source", "size", rate.alias("_rate"), parts.alias("_parts"))
    # Cumulative probabilities of 0, 1, 2, ... copies, far enough that the rest is below a float's precision.
    return rates.withColumn("_cumulative", F.expr("""
        aggregate(
          sequence(1, cast(_rate / _parts + 12 * sqrt(_rate / _parts) + 24 as int)),
          named_struct('p', exp(-_rate / _parts), 'all', array(exp(-_rate / _parts))),
          (s, k) -> named_struct('p', s.p * _rate / _parts / k, 'all', concat(s.all, array(element_at(s.all, -1) + s.p * _rate / _parts / k))),
          s -> s.all)"""))


def _uniform(*cols: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(1 << 53))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    passes: float = 1.0,
    seed: int = 11,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` replicated so that sources stand in the proportion of ``weights``, in random order.

    Returns the columns of ``docs`` and ``copy`` (from 0; replaces a column of
    that name).  Nulls form a source of their own.  Draws depend on id and
    text, so rows equal in both are repeated equally often.  Documents without
    text add no bytes and are drawn at their source's rate.
    """
    docs = docs.drop("copy")
    rates = materialize(repetition_rates(docs, weights, passes, source_col, text_col).drop("size"), "mix-rates")
    if rates.count() <= MAX_BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    rows = docs.join(rates, F.col(source_col).eqNullSafe(F.col("_source")))
    identity = F.xxhash64(F.col(id_col), F.col(text_col))
    rows = rows.withColumn("_identity", identity)

    def drawn(part: Column) -> Column:
        u = _uniform(F.lit(seed), F.col("_identity"), part)
        return F.size(F.filter("_cumulative", lambda c: c <= u))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("_parts")), F.lit(0), lambda n, part: n + drawn(part))
    rows = rows.select(*docs.columns, "_identity", F.posexplode(F.array_repeat(F.lit(0), copies)).alias("copy", "_"))
    rows = rows.withColumn("_order", F.xxhash64(F.lit(seed + 1), "_identity", "copy"))
    return rows.repartition("_order").sortWithinPartitions("_order").select(*docs.columns, "copy")
