"""Mixing sources to target weights.

Each source has a weight and a size in words.  The mix gives every source its
weighted share of the wanted total, up to a most repetitions of its own size;
what a source cannot take goes to the others by weight.  The source's rate is
its target over its size, and each document appears floor(rate) times plus
once more with a probability equal to the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitflow.llm.common import broadcast_within, packed, unpacked, word_count
from transitflow.sources.tables import read_table


def mixing_targets(sizes: DataFrame, total_share: float = 1.5, most_repeats: float = 2.0) -> DataFrame:
    """Words that the mix takes of each source.

    ``sizes`` has one row per source: ``source``, ``source_size``, ``weight``.
    Sources fill up in the order of size over weight.  A source is capped while
    an equal level for all that remain would pass its own limit, so running
    sums over the sources give the same targets as resharing round by round.
    A source of weight 0 gets nothing.
    """
    cap = F.col("source_size") * F.lit(float(most_repeats))
    order = Window.orderBy(F.try_divide(cap, F.col("weight")).asc_nulls_last(), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = F.try_divide(
        F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum(cap).over(before), F.lit(0.0)),
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)),
    )
    leveled = sizes.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= cap)
    shared = F.max(F.when(F.col("open"), F.col("level"))).over(everything)
    return leveled.select(
        "source",
        "source_size",
        F.least(cap, F.coalesce(shared * F.col("weight"), cap)).alias("target"),
    )


def cyclic_weights(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, in code-point order with null last, the weights in turn."""
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), nth % len(weights) + 1))


def mixing_counts(docs: DataFrame, weights: DataFrame | tuple[float, ...], **options) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to ``docs``.

    ``weights`` is a table of ``source`` and ``weight``, or a tuple given to
    the sources in turn.  A null text has size 0; documents without a source
    form one of their own.  A source without words or weight has target 0 and
    no copies.  Input columns named like a result are replaced.  ``options``
    are those of ``_counted``.
    """
    counted = _counted(docs, weights, **options)
    return unpacked(counted, docs.columns, {c: F.col(c) for c in ("size", "source_size", "target", "copies")})


def mix_sources(docs: DataFrame, weights: DataFrame | tuple[float, ...], **options) -> DataFrame:
    """``docs`` with each row as often as the mix takes it."""
    repeated = _counted(docs, weights, **options).where("copies > 0")
    return unpacked(
        repeated.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))), docs.columns, {}
    )


def _counted(
    docs: DataFrame,
    weights: DataFrame | tuple[float, ...],
    source_col: str = "source",
    text_col: str = "text",
    id_col: str = "doc_id",
    total_share: float = 1.5,
    most_repeats: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """Packed rows with their number of copies.

    The extra copy depends on the seed, id and text alone, so a rerun agrees.
    Sizes are summed per task before the shuffle, and only one row per source
    takes part in the window and comes back by join.
    """
    rows = docs.select(packed(docs).alias("row"))
    source, text = F.col(f"row.`{source_col}`"), F.col(f"row.`{text_col}`")
    sizes = rows.groupBy(source.alias("source")).agg(F.sum(word_count(text)).alias("source_size"))
    if isinstance(weights, tuple):
        weighted = cyclic_weights(sizes, weights)
    else:
        given = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("given"))
        weighted = sizes.join(given, F.col("source").eqNullSafe(F.col("named")), "left").select(
            "source", "source_size", F.coalesce("given", F.lit(0.0)).alias("weight")
        )
    targets = broadcast_within(mixing_targets(weighted, total_share, most_repeats))
    sized = rows.select(
        "row",
        source.alias("of"),
        word_count(text).alias("size"),
        _uniform(F.xxhash64(F.lit(seed), F.col(f"row.`{id_col}`"), text)).alias("chance"),
    )
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    copies = F.floor(rate) + F.when(F.col("chance") < rate - F.floor(rate), 1).otherwise(0)
    return sized.join(targets, F.col("of").eqNullSafe(F.col("source"))).select(
        "row", "size", "source_size", "target", copies.cast("int").alias("copies")
    )


def _uniform(hashed: Column) -> Column:
    """A number from 0 up to 1 from a 64-bit hash."""
    return F.shiftrightunsigned(hashed, 11).cast("double") / float(2**53)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 3, 1, 2 in turn, takes of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mixing_counts(docs, (3.0, 1.0, 2.0)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
