"""Mixing sources of documents to target weights by systematic sampling.

Every document of a source expects the same number of copies, the source's
target size over its own size. In a fixed order, the expected copies are summed
up from the first document on, starting from one random offset per source, and
a document is taken once for each whole number that the sum passes at it. So
each source comes as near to its target as whole documents allow.

Documents are ordered by size class, so that short and long ones are taken
alike. The sum over a source is put together from the sums over its groups of
documents, so no source, however large, has to pass through one task.

Defined results: a null text has size zero; a null source is a source of its
own, last in order; sources without words get no copies; rows that repeat are
sampled each. All columns of the input are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from optmargin.llm.tables import WORD

WEIGHTS = (3, 1, 2)  # of the sources in order of name, repeating
TOTAL = 1.5  # size of the mix over the size of all documents
MOST_COPIES = 2  # of a source's size that its target may reach
SLOT_ROWS = 200_000  # documents for each slot that the size classes of all sources are split into
SEED = 7


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = TOTAL) -> DataFrame:
    """Add ``target`` to a table with one row per source, ``source, source_size``.

    Sources share ``total`` times all sizes by weight, but none gets more than
    :data:`MOST_COPIES` times its own size; what it can't take goes to the
    others by weight. Take the sources by how soon they reach their limit, and
    for each the share per unit of weight that is left if all before it stopped
    at theirs. That share rises as long as sources stop and falls afterwards, so
    the highest one is the share of all that don't stop.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")
    limits = sources.withColumns(
        {
            "weight": F.element_at(F.array(*map(F.lit, weights)), place),
            "most": (MOST_COPIES * F.col("source_size")).cast("double"),
        }
    )
    all_sources = Window.partitionBy()
    from_here = Window.orderBy(
        (F.col("most") / F.col("weight")).desc(), F.col("source").desc_nulls_first()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stopped = F.sum("most").over(all_sources) - F.sum("most").over(from_here)
    share = (total * F.sum("source_size").over(all_sources) - stopped) / F.sum("weight").over(from_here)
    return (
        limits.withColumn("share", share)
        .withColumn("target", F.least("most", F.max("share").over(all_sources) * F.col("weight")))
        .drop("weight", "most", "share")
    )


def sampled(
    documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = TOTAL, seed: int = SEED
) -> DataFrame:
    """Add ``source_size``, ``target`` and the number of ``copies`` to rows with ``doc_id, source, size``."""
    slots = -(-documents.count() // SLOT_ROWS) or 1
    rows = documents.withColumns(
        {
            "class": F.floor(4 * F.log2(F.col("size") + 1)).cast("int"),
            "slot": F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(slots)).cast("int"),
        }
    )
    group = ["source", "class", "slot"]
    groups = rows.groupBy(*group).agg(F.count("*").alias("documents"), F.sum("size").alias("size"))
    sources = groups.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum("documents").alias("source_documents")
    )
    in_source = Window.partitionBy("source").orderBy("class", "slot").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(sources, weights, total)
    before = (
        groups.withColumn("before", F.coalesce(F.sum("documents").over(in_source), F.lit(0)))
        .alias("g")
        .join(targets.alias("t"), F.col("g.source").eqNullSafe(F.col("t.source")))
        .select(*(F.col(f"g.{name}").alias(f"group_{name}") for name in group), "before", "source_size", "target")
    )
    same = [F.col(name).eqNullSafe(F.col(f"group_{name}")) for name in group]
    place = F.col("before") + F.row_number().over(Window.partitionBy(*group).orderBy("size", "doc_id"))
    # A multiple of 1/1024, so that sums of whole numbers of copies stay exact.
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1024)) / 1024
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return (
        rows.join(before, same)
        .withColumns({"place": place, "rate": rate, "offset": offset})
        .withColumn(
            "copies",
            F.floor(F.col("offset") + F.col("place") * F.col("rate"))
            - F.floor(F.col("offset") + (F.col("place") - 1) * F.col("rate")),
        )
        .select(*documents.columns, "source_size", "target", "copies")
    )


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = TOTAL) -> DataFrame:
    """The mixed documents, with the columns of the input; a document that is taken twice is there twice."""
    rows = documents.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.struct(*documents.columns).alias("document")
    )
    return (
        sampled(rows, weights, total)
        .where("copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("document.*")
    )
