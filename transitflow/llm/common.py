"""Helpers that the corpus operators share."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.session import checkpoint_dir

# Words are what the ASCII blanks leave: space, tab, line feed, vertical tab,
# form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs a re-read and never a different answer.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "corpus", f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_within(df: DataFrame, most_bytes: int = 32 * 2**20) -> DataFrame:
    """A small result, marked for broadcast if its rows as JSON stay within
    ``most_bytes``; otherwise the join that follows shuffles both sides."""
    small = stored(df, "small")
    size = small.select(F.sum(F.octet_length(F.to_json(packed(small))))).first()[0] or 0
    return F.broadcast(small) if size <= most_bytes else small


def likely_members(rows: DataFrame, key: str, wanted: DataFrame, wanted_key: str, bits: int = 2**27) -> DataFrame:
    """``rows`` without most of those whose key is not among the wanted ones.

    An exact join should follow.  It then shuffles few rows that find no
    partner.  The wanted keys travel as one bitmap of at most ``bits`` bits (16
    MB), which bounds the broadcast at any input size; a crowded bitmap only
    lets more rows through.
    """
    place = lambda k: F.pmod(F.xxhash64(k), F.lit(bits))
    bitmaps = (
        wanted.select(place(wanted_key).alias("place"))
        .groupBy(F.bitmap_bucket_number("place").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bitmap"))
    )
    position = F.bitmap_bit_position(place(key))
    byte = F.conv(F.hex(F.substring("bitmap", (position / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    return (
        rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(place(key)) == F.col("bucket"))
        .where(F.getbit(byte, (position % 8).cast("int")) == 1)
        .drop("bucket", "bitmap")
    )


def packed(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, safe from names used beside it."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def unpacked(df: DataFrame, columns: list[str], results: dict[str, Column], row: str = "row") -> DataFrame:
    """The packed columns again, then ``results``; a result replaces an input
    column of the same name."""
    taken = {c.lower() for c in results}
    kept = [F.col(row)[c].alias(c) for c in columns if c.lower() not in taken]
    return df.select(*kept, *[value.alias(name) for name, value in results.items()])


def word_count(text: Column) -> Column:
    """Number of words of a text; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def held_out(doc_id: Column) -> Column:
    """True for the fixed quarter of documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
