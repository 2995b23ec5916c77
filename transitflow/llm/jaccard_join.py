"""Similarity join of documents on their word n-grams.

MinHash signatures are cut into bands; documents that agree on a whole band
are candidates.  Instead of listing pairs, each band bucket links its members
to one of them, and the connected groups of candidates are then verified on
their full n-gram sets in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.llm.common import likely_members, packed, stored, unpacked
from transitflow.llm.components import component_roots
from transitflow.sources.tables import read_table

ODD = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(ODD), -1, 2**64))
# Beyond ASCII: what parts words, and letters of scripts that put no gap between words.
SIGNS = regex.compile(r"[^\x00-\x7F\p{L}\p{M}\p{N}]")
UNSPACED = regex.compile(r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\p{M}*")
WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def choose_bands(similarity: float, recall: float, most_hashes: int) -> tuple[int, int]:
    """Bands and rows per band that find pairs of the given similarity with the
    wanted probability.  More rows let fewer dissimilar pairs through, so the
    most rows that the number of hashes allows are taken."""
    for rows in range(most_hashes, 0, -1):
        bands = int(np.ceil(np.log(1 - recall) / np.log1p(-(similarity**rows)))) if similarity < 1 else 1
        if bands * rows <= most_hashes:
            return bands, rows
    raise ValueError(f"{most_hashes} hashes cannot reach a recall of {recall}")


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spaced(text: str) -> str:
    """``text`` with gaps between all words."""
    return text if text.isascii() else UNSPACED.sub(r" \g<0> ", SIGNS.sub(" ", text))


def ngram_hashes(texts: list[str], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word n-grams of all texts, and each one's text.

    Words are runs of letters and digits in lower case; in scripts without gaps
    between words, every letter is one.  A text of fewer words has them all as
    its one n-gram; a text without words has none.
    """
    coded = [spaced(t.lower()).encode("utf-8", "replace") + b" " for t in texts]
    data = np.frombuffer(b" " + b"".join(coded), np.uint8)
    in_word = WORD_BYTES[data]
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    start, end = edges[0::2], edges[1::2]
    # A word's hash is the difference of two running sums, moved to power 0.
    powers = np.cumprod(np.full(len(data), ODD, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers)])
    back = np.cumprod(np.full(len(data), INVERSE, np.uint64))
    words = _mixed((sums[end] - sums[start]) * back[start])
    owner = np.searchsorted(np.cumsum([1, *map(len, coded)]), start, "right") - 1
    count = np.bincount(owner, minlength=len(texts))
    grams = words.copy()
    for i in range(1, n):
        grams *= ODD
        grams[: max(len(words) - i, 0)] += words[i:]
    whole = np.zeros(len(words), bool)
    whole[: max(len(words) - n + 1, 0)] = owner[n - 1 :] == owner[: max(len(words) - n + 1, 0)]
    short = np.flatnonzero((count > 0) & (count < n))
    first = (np.cumsum(count) - count)[short]
    totals = []
    for f, size in zip(first, count[short]):
        total = np.uint64(size)
        for w in words[f : f + size]:
            total = np.uint64((int(total) * int(ODD) + int(w)) % 2**64)
        totals.append(total)
    return (
        np.concatenate([_mixed(grams[whole]), _mixed(np.array(totals, np.uint64))]),
        np.concatenate([owner[whole], short]),
    )


def band_hashes(texts: list[str], n: int, bands: int, rows: int) -> list[np.ndarray]:
    """One hash per band and text; none for texts without words."""
    grams, owner = ngram_hashes(texts, n)
    order = np.argsort(owner, kind="stable")
    grams, owner = grams[order], owner[order]
    present, first = np.unique(owner, return_index=True)
    out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(texts)
    if not len(present):
        return out
    seeds = _mixed(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    keys = np.zeros((bands, len(present)), np.uint64)
    for i, seed in enumerate(seeds):
        band = i // rows
        keys[band] = _mixed(keys[band] * ODD + np.minimum.reduceat(grams * seed, first) + np.uint64(band))
    for text, key in zip(present, keys.T):
        out[text] = key.view(np.int64)
    return out


def similar_pairs(sets: list[np.ndarray], similarity: float, other: list[np.ndarray] | None = None) -> np.ndarray:
    """Whether each pair of n-gram sets reaches the similarity.

    Shared n-grams are counted by a matrix product over the n-grams that occur
    more than once, a few thousand columns at a time.
    """
    many = sets + (other or [])
    sizes = np.array([len(s) for s in many])
    grams, column, counts = np.unique(np.concatenate(many), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(many)), sizes)
    place = np.cumsum(counts > 1) - 1
    keep = counts[column] > 1
    row, column = row[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    left, right = len(sets), slice(len(sets), None) if other is not None else slice(None)
    shared = np.zeros((left, len(other) if other is not None else left))
    width = 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        marks = np.zeros((len(many), width), np.float32)
        marks[row[a:b], column[a:b] - first] = 1
        shared += marks[:left] @ marks[right].T
    union = sizes[:left, None] + sizes[right][None, :] - shared
    return (shared >= similarity * union - 1e-9) & (union > 0)


def verify_links(docs: pd.DataFrame, n: int, similarity: float) -> pd.DataFrame:
    """Links and local group of documents that share candidates.

    ``docs`` holds rows of one or more candidate groups (``root``), each with
    the pair of blocks (``one``, ``two``) to compare.  Every pair across the
    blocks is checked on full n-gram sets.  Returned are a row per document and
    block pair: how many documents it links to there, and the smallest node
    that links lead to.
    """
    grams, owner = ngram_hashes(docs["text"].tolist(), n)
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    sets = np.split(grams[fresh], np.searchsorted(owner[fresh], np.arange(1, len(docs))))
    node, copies, block = (docs[c].to_numpy() for c in ("node", "copies", "block"))
    links, lowest = np.zeros(len(docs), np.int64), node.copy()
    for (_, one, two), members in docs.groupby(["root", "one", "two"], sort=False).indices.items():
        left, right = members[block[members] == one], members[block[members] == two]
        if one == two:
            near = similar_pairs([sets[i] for i in left], similarity)
            np.fill_diagonal(near, False)
        else:
            near = similar_pairs([sets[i] for i in left], similarity, [sets[i] for i in right])
            links[right] += near.T @ copies[left]
        links[left] += near @ copies[right]
        a, b = np.nonzero(near)
        while True:
            before = lowest[members].sum()
            np.minimum.at(lowest, right[b], lowest[left[a]])
            np.minimum.at(lowest, left[a], lowest[right[b]])
            if lowest[members].sum() == before:
                break
    return pd.DataFrame({"node": node, "links": links, "lowest": lowest})


def _classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n: int = 5,
    similarity: float = 0.8,
    recall: float = 0.999,
    most_hashes: int = 100,
    block_docs: int = 256,
    block_chars: int = 8_000_000,
) -> DataFrame:
    """Packed rows with their class; see ``similar_documents``.

    Equal texts are one node of the graph from the start.  A bucket of any size
    adds one edge per member.  A large candidate group is cut into blocks, and
    each pair of blocks is a task of its own that returns sums, not pairs.
    """
    bands, rows_per_band = choose_bands(similarity, recall, most_hashes)

    @F.pandas_udf("array<long>")
    def signature(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = ["" if t is None else t for t in batch]
            out, first, chars = [], 0, 0
            for i, t in enumerate(texts, 1):
                chars += len(t)
                if chars >= 1_000_000 or i == len(texts):
                    out += band_hashes(texts[first:i], n, bands, rows_per_band)
                    first, chars = i, 0
            yield pd.Series(out, dtype=object)

    text = F.coalesce(F.col(f"row.`{text_col}`"), F.lit(""))
    rows = docs.select(packed(docs).alias("row"))
    rows = stored(
        rows.select(
            "row",
            F.monotonically_increasing_id().alias("row_no"),
            F.sha2(text.cast("binary"), 256).alias("digest"),
            F.length(text).alias("chars"),
            signature(text).alias("bands"),
        ),
        "signatures",
    )
    worded = rows.where(F.size("bands") > 0)
    nodes = stored(
        worded.groupBy("digest").agg(
            F.min("row_no").alias("node"),
            F.count(F.lit(1)).alias("copies"),
            F.max("chars").alias("chars"),
            F.min(f"row.`{id_col}`").alias("id"),
        ),
        "nodes",
    )
    banded = worded.join(nodes.select("node"), F.col("row_no") == F.col("node")).select(
        "node", F.explode("bands").alias("band")
    )
    buckets = banded.groupBy("band").agg(F.min("node").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = stored(
        component_roots(banded.join(buckets, "band").select(F.col("node").alias("a"), "b")).join(
            nodes.select("node", "copies", "chars"), "node"
        ),
        "candidates",
    )
    groups = candidates.groupBy("root").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / block_docs, F.sum("chars") / block_chars)).cast("int").alias("blocks")
    )
    tasks = -(-candidates.count() // block_docs) or 1
    placed = candidates.join(groups, "root").select(
        "node", "root", "copies", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block")
    )
    paired = (
        likely_members(worded.select("row_no", text.alias("text")), "row_no", candidates, "node")
        .join(placed, F.col("row_no") == F.col("node"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select(
            "node", "root", "copies", "block", "text", "blocks",
            F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
        )
        .withColumn(
            "task",
            F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(tasks))).otherwise(
                F.xxhash64("root", "one", "two")
            ),
        )
        .drop("blocks")
    )
    verified = stored(
        paired.groupBy("task").applyInPandas(
            lambda part: verify_links(part, n, similarity), "node long, links long, lowest long"
        ),
        "links",
    )
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    classes = component_roots(verified.select(F.col("node").alias("a"), F.col("lowest").alias("b")))
    # Classes are counted on one narrow row per text, so whole rows are shuffled once.
    known = stored(
        nodes.join(links, "node", "left")
        .join(classes, "node", "left")
        .select(
            F.col("digest").alias("node_digest"), "node", "id", "copies",
            F.coalesce("root", "node").alias("class"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        ),
        "known",
    )
    totals = known.groupBy("class").agg(
        F.min("id").alias("class_id"), F.sum("copies").alias("class_size"), F.min("node").alias("first_row")
    )
    known = known.join(totals, "class").select("node_digest", "links", "class_id", "class_size", "first_row")
    alone = F.col("node_digest").isNull()
    return rows.join(known, (F.col("digest") == F.col("node_digest")) & (F.size("bands") > 0), "left").select(
        "row",
        F.when(alone, F.col(f"row.`{id_col}`")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("links", F.lit(0)).alias("links"),
        (alone | (F.col("row_no") == F.col("first_row"))).alias("first_of_class"),
    )


def similar_documents(docs: DataFrame, **options) -> DataFrame:
    """Add ``class_id``, ``class_size``, ``links`` and ``first_of_class`` to ``docs``.

    Two documents are linked when the Jaccard similarity of their sets of ``n``
    successive words is at least ``similarity``; ``links`` counts a document's
    partners, copies included.  Linked documents form classes, named by their
    smallest id (null if no member has one); exactly one row of each is
    ``first_of_class``.  Words are runs of letters and digits in lower case; in
    scripts without gaps between words, every letter is one.  Null texts and texts without words link to nothing.
    Input columns named like a result are replaced.  ``options`` are those of
    ``_classes``.
    """
    results = ("class_id", "class_size", "links", "first_of_class")
    return unpacked(_classes(docs, **options), docs.columns, {c: F.col(c) for c in results})


def drop_similar(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each class of similar documents."""
    return unpacked(_classes(docs, **options).where("first_of_class"), docs.columns, {})


def document_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of similar documents for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return similar_documents(docs).select("doc_id", "class_id", "class_size", "links")
