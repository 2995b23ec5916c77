"""Exact deduplication by progressive refinement.

Rows are told apart by length, then by a hash of the first characters, and
only rows that still share both with another row get their whole text hashed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.llm.common import packed, stored, unpacked
from transitflow.sources.tables import read_table


def mark_copies(docs: DataFrame, digest_all: bool = False, **options) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to ``docs``.

    Texts are equal when they are identical; null counts as empty.  Of equal
    texts the row with the largest id stays; null ids come last, and of rows
    that repeat the id as well exactly one stays.  ``text_sha256`` is null for
    texts that the first two steps already proved unique, unless ``digest_all``
    asks for every digest.  Input columns named like a result are replaced.
    ``options`` are those of ``_copy_groups``.
    """
    results = ("keep_id", "group_size", "kept", "text_sha256")
    marked = _copy_groups(docs, digest_all=digest_all, **options)
    return unpacked(marked, docs.columns, {c: F.col(c) for c in results})


def drop_copies(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    return unpacked(_copy_groups(docs, **options).where("kept"), docs.columns, {})


def _copy_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    prefix_chars: int = 256,
    digest_all: bool = False,
) -> DataFrame:
    """Packed rows with their group of equal texts.

    Every count is aggregated before the shuffle, so a text that fills a third
    of the table costs one row per task.  Above Spark's size limit for runtime
    Bloom filters, rows without a rival are not even shuffled.
    """
    text = F.coalesce(F.col(f"row.`{text_col}`"), F.lit(""))
    rows = docs.select(packed(docs).alias("row")).select(
        "row",
        F.octet_length(text).alias("size"),
        F.xxhash64(F.substring(text, 1, prefix_chars)).alias("prefix"),
    )
    by_prefix = rows.groupBy("size", "prefix").agg(F.count(F.lit(1)).alias("n"))
    by_size = by_prefix.groupBy("size").agg(F.sum("n").alias("same_size")).where("same_size > 1")
    rivals = (
        by_prefix.where("n > 1")
        .join(by_size.select("size"), "size", "left_semi")
        .select("size", "prefix", F.lit(True).alias("rival"))
    )
    hashed = stored(
        rows.join(rivals, ["size", "prefix"], "left").select(
            "row",
            F.monotonically_increasing_id().alias("row_no"),
            F.when(F.col("rival") | F.lit(digest_all), F.sha2(text.cast("binary"), 256)).alias("text_sha256"),
            F.coalesce("rival", F.lit(False)).alias("rival"),
        ),
        "copies",
    )
    doc_id = F.col(f"row.`{id_col}`")
    groups = (
        hashed.where("rival")
        .groupBy(F.col("text_sha256").alias("shared"), doc_id.alias("id"))
        .agg(F.count(F.lit(1)).alias("n"), F.max("row_no").alias("last_row"))
        .groupBy("shared")
        .agg(
            F.max("id").alias("group_id"),
            F.sum("n").alias("n"),
            F.coalesce(F.max_by("last_row", "id"), F.max("last_row")).alias("keep_row"),
        )
    )
    groups = stored(groups, "groups")  # as plain rows, a join can split a hot group
    alone = F.col("n").isNull()
    return hashed.join(groups, F.col("rival") & (F.col("text_sha256") == F.col("shared")), "left").select(
        "row",
        F.when(alone, doc_id).otherwise(F.col("group_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row_no") == F.col("keep_row"))).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy that stays, the group's size and the digest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return mark_copies(docs, digest_all=True).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


DOCUMENT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       row_number() OVER (PARTITION BY coalesce(text, '') ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
