"""Filtering web captures by dated URL lists.

List entries are dated: an entry is added, and perhaps removed later.  They
become intervals of validity, and each capture is judged by the entries that
were active when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitflow.llm.common import likely_members, packed, stored, unpacked


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``list_name``, ``pattern``, ``valid_from`` and ``valid_to`` (not included;
    null while active) from dated entries ``list_name``, ``pattern``, ``listed``
    (true: added, false: removed) and ``dated``.

    Repeated notices change nothing; of two on the same instant the removal
    counts.  Entries without a pattern, date or action are ignored.
    """
    clean = (
        entries.where("pattern IS NOT NULL AND dated IS NOT NULL AND listed IS NOT NULL")
        .groupBy("list_name", F.lower(F.trim("pattern")).alias("pattern"), "dated")
        .agg(F.min("listed").alias("listed"))
    )
    by_entry = Window.partitionBy("list_name", "pattern").orderBy("dated")
    changes = clean.withColumn("was", F.coalesce(F.lag("listed").over(by_entry), F.lit(False))).where("listed <> was")
    return (
        changes.withColumn("valid_to", F.lead("dated").over(by_entry))
        .where("listed")
        .select("list_name", "pattern", F.col("dated").alias("valid_from"), "valid_to")
    )


def url_keys(url: Column) -> Column:
    """What a list can name to cover a URL: its host, each parent domain, and
    the host with each leading part of the path."""
    bare = F.regexp_replace(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/@?#]*@)?|[?#].*$", "")
    parts = F.split(bare, "/")
    host = F.regexp_replace(F.element_at(parts, 1), r":[0-9]*$|\.$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    paths = F.transform(
        F.sequence(F.lit(1), F.size(parts)),
        lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(parts, 2, i - 1), "/")),
    )
    return F.array_distinct(F.concat(domains, paths))


def filter_urls(
    captures: DataFrame, entries: DataFrame, url_col: str = "url", time_col: str = "fetched_at"
) -> DataFrame:
    """Add ``blocked``, ``matched_lists`` and ``matched_pattern`` to ``captures``.

    A capture is blocked when an entry that names its host, a parent domain or
    a leading part of its path was active at fetch time; the longest such
    pattern is returned.  Captures without URL or fetch time match nothing.
    Repeated rows get equal answers.  Input columns named like a result are
    replaced.

    Keys that no list names, such as most top-level domains, stay out of the
    join.  It compares small keys, and a host that holds a third of all captures
    is split between tasks because no step needs its rows together.
    """
    intervals = stored(validity_intervals(entries), "entries")
    rows = stored(
        captures.select(packed(captures).alias("row")).withColumn("row_no", F.monotonically_increasing_id()), "captures"
    )
    keys = rows.select(
        "row_no", F.col(f"row.`{time_col}`").alias("at"), F.explode(url_keys(F.col(f"row.`{url_col}`"))).alias("pattern")
    )
    active = (F.col("at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to")))
    matches = (
        likely_members(keys, "pattern", intervals, "pattern")
        .join(intervals, "pattern")
        .where(active)
        .groupBy(F.col("row_no").alias("matched_row"))
        .agg(
            F.array_sort(F.collect_set("list_name")).alias("matched_lists"),
            F.max(F.struct(F.length("pattern").alias("size"), "pattern")).alias("longest"),
        )
    )
    return unpacked(
        rows.join(matches, F.col("row_no") == F.col("matched_row"), "left"),
        captures.columns,
        {
            "blocked": F.col("matched_row").isNotNull(),
            "matched_lists": F.coalesce("matched_lists", F.array().cast("array<string>")),
            "matched_pattern": F.col("longest.pattern"),
        },
    )
