"""Bloom filters that say which parts of a stored table may hold an id.

A table filled by micro-batches lies in folders ``bucket=.../batch_id=...``,
where the bucket is a hash of the row's id.  Beside it, each batch stores a
filter of the ids it added: pages of 32,768 bits, of which every id marks eight
in one page.  A later batch first probes the pages merged over all batches,
which rules out nearly all ids that are new; the few others then find the
batches that may hold them.  Only those folders of the table are read.

A filter never misses a stored id.  With more ids than planned for it names
more folders than needed, and results stay the same.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.streaming.sinks import read_batches, table_exists, write_batch

PAGE_BITS = 32768  # width of Spark's bitmap functions
IDS_PER_PAGE = 1024
MARKS = 8
BUCKETS = 64
SCHEMA = "page int, bits binary, pages int, bucket int, batch_id long"


def bucket_of(key: str, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _page(key: str, pages: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit("page")), F.lit(pages)).cast("int")


def _positions(key: str) -> list[Column]:
    """The bits that an id marks in its page, by double hashing."""
    h = F.xxhash64(key, F.lit("bit"))
    first = F.pmod(h, F.lit(PAGE_BITS))
    stride = F.pmod(F.shiftright(h, 16), F.lit(PAGE_BITS // 2)) * 2 + 1
    return [F.pmod(first + i * stride, F.lit(PAGE_BITS)) for i in range(MARKS)]


def id_filter(rows: DataFrame, key: str, pages: int) -> DataFrame:
    """The filter pages of ``rows``, which have ``bucket``."""
    marks = rows.select("bucket", _page(key, pages).alias("page"), F.explode(F.array(*_positions(key))).alias("_bit"))
    return (
        marks.groupBy("bucket", "page")
        .agg(F.bitmap_construct_agg("_bit").alias("bits"))
        .withColumn("pages", F.lit(pages))
    )


def _may_hold(bits: Column, places: Column) -> Column:
    def marked(p: Column) -> Column:
        byte = F.conv(F.hex(F.substring(bits, (F.shiftright(p, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        return byte.bitwiseAND(F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), (p % 8 + 1).cast("int"))) != 0

    return F.forall(places, marked)


def _filter_path(store_path: str) -> str:
    return f"{store_path.rstrip('/')}_id_filters"


def has_filters(spark: SparkSession, store_path: str) -> bool:
    return table_exists(spark, _filter_path(store_path))


def planned_pages(spark: SparkSession, store_path: str, expected_ids: int) -> int:
    """Pages per bucket: those of the stored filters, else enough for ``expected_ids``."""
    stored = read_batches(spark, _filter_path(store_path), SCHEMA) if has_filters(spark, store_path) else None
    known = stored.select("pages").first() if stored else None
    return known.pages if known else max(1, math.ceil(expected_ids / (BUCKETS * IDS_PER_PAGE)))


def store_filter(rows: DataFrame, key: str, store_path: str, batch_id: int, expected_ids: int) -> None:
    """Store the filter of the ids that one batch adds; a replay replaces it."""
    pages = planned_pages(rows.sparkSession, store_path, expected_ids)
    write_batch(id_filter(rows, key, pages), _filter_path(store_path), batch_id, ("bucket",))


def stored_near(spark: SparkSession, rows: DataFrame, key: str, store_path: str, batch_id: int) -> DataFrame:
    """Rows of earlier batches from the folders that may hold ids of ``rows``.

    A table that has no filters yet is read whole.  The folders' names reach
    the driver, as they do whenever Spark lists the table.
    """
    stored = read_batches(spark, store_path, before=batch_id)
    if not has_filters(spark, store_path):
        return stored
    filters = read_batches(spark, _filter_path(store_path), SCHEMA, before=batch_id)
    pages = planned_pages(spark, store_path, 1)
    place = ["bucket", "page"]
    probes = rows.select("bucket", _page(key, pages).alias("page"), F.array(*_positions(key)).alias("places"))
    merged = filters.groupBy(*place).agg(F.bitmap_or_agg("bits").alias("bits")).alias("f")
    same = lambda a: (F.col(f"{a}.bucket") == F.col("f.bucket")) & (F.col(f"{a}.page") == F.col("f.page"))
    known = probes.alias("p").join(merged, same("p") & _may_hold(F.col("f.bits"), F.col("p.places")), "left_semi")
    folders = (
        known.alias("k")
        .join(filters.alias("f"), same("k") & _may_hold(F.col("f.bits"), F.col("k.places")))
        .select("f.bucket", "f.batch_id")
        .distinct()
        .collect()
    )
    names = [f"{r.bucket}/{r.batch_id}" for r in folders]
    return stored.where(F.concat_ws("/", "bucket", "batch_id").isin(names))
