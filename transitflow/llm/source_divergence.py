"""How far the sources of a language differ in the words they use.

Term frequencies of any two sources are compared over all terms of their
language.  Most terms are missing in most sources, and many terms have equal
counts, so the comparison starts from the terms that both lack and corrects it:
once for each source's different counts, and once for each two sources that
share a term.  The latter come from a frequent-pattern tree: every term is a
path of its sources in order, with their counts, and terms that begin alike
share nodes, so that each node meets each of its ancestors once for all of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitflow.llm.common import broadcast_within, stored
from transitflow.sources.tables import read_table

# Letters stay, A to Z in lower case, as do the bytes of characters beyond ASCII; all else is a gap.
TO_TERMS = bytes(b if b >= 128 or chr(b).islower() else ord(chr(b).lower()) if chr(b).isupper() else 32 for b in range(256))
GROUP = ["lang", "source"]


def count_terms(batches: Iterator[pa.RecordBatch], most_terms: int = 2**18, part_bytes: int = 2**22) -> Iterator[pa.RecordBatch]:
    """Terms of (lang, source, text) rows, counted for as many rows as fit.

    Counts are handed on whenever more than ``most_terms`` terms are held.
    Long texts are split into terms about ``part_bytes`` at a time.
    """
    held: dict[tuple, tuple[Counter, Counter]] = {}
    size = 0

    def handed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in held.items():
            if n:
                values = [[lang] * len(n), [source] * len(n), pa.array(n.keys(), pa.binary()).cast(pa.string()), n.values(), map(docs.get, n)]
                types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], [*GROUP, "term", "n", "docs"])
        held.clear()

    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
            n, docs = held.setdefault((lang, source), (Counter(), Counter()))
            before = len(n)
            data = text.as_buffer().to_pybytes().translate(TO_TERMS)
            own, start = set(), 0
            while start < len(data):
                gap = data.find(b" ", start + part_bytes)
                end = gap if gap >= 0 else len(data)
                terms = data[start:end].split()
                n.update(terms)
                own.update(terms)
                start = end
            docs.update(own)
            size += len(n) - before
            if size > most_terms:
                size = 0
                yield from handed_on()
    yield from handed_on()


def term_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(lang, source, term): occurrences ``n`` and number of documents ``docs``."""
    known = lambda column, name: F.coalesce(F.col(column), F.lit("")).alias(name)
    return (
        docs.select(*[known(c, c) for c in GROUP], known(text_col, "text"))
        .mapInArrow(count_terms, "lang string, source string, term string, n long, docs long")
        .groupBy(*GROUP, "term")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    )


def share(count: Column | str, total: Column | str, terms: Column | str) -> Column:
    """Smoothed share of a term in billionths: 1 + floor(10^9 (count + 1) / (total + terms))."""
    exact = lambda c: F.col(c).cast("decimal(20,0)") if isinstance(c, str) else c.cast("decimal(20,0)")
    return F.call_function("div", F.lit(10**9).cast("decimal(10,0)") * (exact(count) + 1), exact(total) + exact(terms)) + 1


def distance(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / q)"""
    return F.call_function("div", (p - q) * (p - q), q)


def array_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def tree_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for each two sources that share terms.

    Rows are a language, a path of (source, p, p0) and the number of terms with
    that path, sorted, so that equal beginnings are neighbours.  ``p`` is the
    term's share in the source and ``p0`` that of a term the source lacks.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        langs = batch["lang"].dictionary_encode()
        paths, terms = batch["path"], batch["terms"].to_numpy()
        steps = paths.flatten()
        sources = steps.field("source").dictionary_encode()
        lengths = paths.value_lengths().to_numpy()
        filled = np.arange(lengths.max()) < lengths[:, None]

        def level(values: np.ndarray) -> np.ndarray:
            table = np.full(filled.shape, -1, np.int64)
            table[filled] = values
            return table

        source = level(sources.indices.to_numpy())
        p, p0 = level(steps.field("p").to_numpy()), level(steps.field("p0").to_numpy())
        lang = langs.indices.to_numpy().astype(np.int64)
        # Steps that a row shares with the one before it belong to the same nodes.
        same = (source[1:] == source[:-1]) & (p[1:] == p[:-1]) & filled[1:] & (lang[1:] == lang[:-1])[:, None]
        shared = np.concatenate([[0], np.logical_and.accumulate(same, axis=1).sum(axis=1)])
        n_sources = len(sources.dictionary)
        keys, values = [], []
        for depth in range(1, filled.shape[1]):
            starts = np.flatnonzero(shared <= depth)
            weight = np.add.reduceat(terms, starts)
            is_node = lengths[starts] > depth
            node, weight = starts[is_node], weight[is_node, None]
            r, s = source[node, :depth], source[node, depth, None]
            pr, ps, r0, s0 = p[node, :depth], p[node, depth, None], p0[node, :depth], p0[node, depth, None]
            for a, b, pa_, pb, a0, b0 in ((r, s, pr, ps, r0, s0), (s, r, ps, pr, s0, r0)):
                both = array_distance(pa_, pb) - array_distance(pa_, b0) - array_distance(a0, pb) + array_distance(a0, b0)
                keys.append(((lang[node, None] * n_sources + a) * n_sources + b).ravel())
                values.append((both * weight).ravel())
        if not keys:
            continue
        key, place = np.unique(np.concatenate(keys), return_inverse=True)
        value = np.zeros(len(key), np.int64)
        np.add.at(value, place, np.concatenate(values))
        rest, item = np.divmod(key, n_sources)
        lang_no, first = np.divmod(rest, n_sources)
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(lang_no)), sources.dictionary.take(pa.array(first)), sources.dictionary.take(pa.array(item)), pa.array(value)],
            ["lang", "source", "item", "value"],
        )


def compare_sources(docs: DataFrame, text_col: str = "text", least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Sources that differ most within a language, and the terms that set each
    source apart from its language.

    ``docs`` has ``lang`` and ``source``; nulls there and in the text count as
    ''.  Terms are runs of letters (every character beyond ASCII counts as one),
    in lower case as far as A to Z go; those in fewer than ``least_docs``
    documents of a language are left out.  Returns lang, source, part, item,
    value and rank: part ``pair`` compares a source with every other one of its
    language, part ``term`` lists the source's ``top_terms`` overused terms.
    All arithmetic is exact.  An empty table gives no rows; a repeated row
    counts as one more document.
    """
    found = stored(term_counts(docs, text_col), "terms")
    terms = stored(
        found.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .where(F.col("docs") >= least_docs)
        .select("lang", "term", "lang_n", F.inline("sources")),
        "kept-terms",
    )
    totals = terms.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    langs = (
        terms.groupBy("lang", "term").agg(F.first("lang_n").alias("n"))
        .groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    )
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    groups = (
        docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in GROUP]).distinct()
        .join(totals, GROUP, "left")
        .join(langs, "lang", "left")
        .select(*GROUP, zero("total"), zero("terms"), zero("lang_total"))
        .withColumn("p0", F.when(F.col("terms") > 0, share(F.lit(0), "total", "terms")))
    )
    groups = broadcast_within(groups)
    shares = stored(terms.join(groups, GROUP).withColumn("p", share("n", "total", "terms")), "shares")
    return _pairs(groups, shares).unionByName(_terms(shares, top_terms))


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    other = groups.select("lang", F.col("source").alias("item"), F.col("p0").alias("q0"))
    apart = F.col("source") != F.col("item")
    lacking = groups.join(other, "lang").where(apart).select(
        *GROUP, "item", F.coalesce(F.col("terms") * distance(F.col("p0"), F.col("q0")), F.lit(0)).alias("value")
    )
    # Terms that one of the two has, by the source's different shares.
    counts = shares.groupBy(*GROUP, "p", "p0").agg(F.count(F.lit(1)).alias("n"))
    one_sided = counts.join(other, "lang").where(apart)
    p, p0, q0, n = (F.col(c) for c in ("p", "p0", "q0", "n"))
    ahead = one_sided.select(*GROUP, "item", (n * (distance(p, q0) - distance(p0, q0))).alias("value"))
    behind = one_sided.select(
        "lang", F.col("item").alias("source"), F.col("source").alias("item"), (n * (distance(q0, p) - distance(q0, p0))).alias("value")
    )
    paths = (
        shares.groupBy("lang", "term")
        .agg(F.sort_array(F.collect_list(F.struct("source", "p", "p0"))).alias("path"))
        .groupBy("lang", "path")
        .agg(F.count(F.lit(1)).alias("terms"))
    )
    shared = (
        paths.repartitionByRange("lang", "path")
        .sortWithinPartitions("lang", "path")
        .mapInArrow(tree_corrections, "lang string, source string, item string, value long")
    )
    value = F.sum(F.col("value").cast("decimal(20,0)")).cast("long").alias("value")
    pairs = lacking.unionByName(ahead).unionByName(behind).unionByName(shared).groupBy(*GROUP, "item").agg(value)
    return _ranked(pairs, "pair")


def _terms(shares: DataFrame, most: int) -> DataFrame:
    in_lang = share("lang_n", "lang_total", "terms")
    overused = shares.withColumn("q", in_lang).where(F.col("p") > F.col("q"))
    values = overused.select(*GROUP, F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))
    return _ranked(values, "term").where(F.col("rank") <= most)


def _ranked(values: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    return values.select(*GROUP, F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of all documents differ, by language."""
    return compare_sources(read_table(spark, tables_dir, "documents"))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents
), words AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
langs AS (SELECT lang, count(*) AS v, sum(n) AS total FROM kept GROUP BY ALL),
grouped AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
  SELECT g.lang, g.source, k.term, k.n AS lang_n, count(w.term)::HUGEINT AS n
  FROM grouped g JOIN kept k USING (lang) LEFT JOIN words w ON (w.lang, w.source, w.term) = (g.lang, g.source, k.term)
  GROUP BY ALL
), shares AS (
  SELECT c.lang, source, term, n,
         1 + (1000000000 * (n + 1)) // (sum(n) OVER (PARTITION BY c.lang, source) + v)::HUGEINT AS p,
         1 + (1000000000 * (lang_n + 1)) // (total + v)::HUGEINT AS q
  FROM counts c JOIN langs l ON l.lang = c.lang
), found AS (
  SELECT g.lang, g.source, 'pair' AS part, h.source AS item,
         coalesce(sum((a.p - b.p) * (a.p - b.p) // b.p), 0)::BIGINT AS value
  FROM grouped g JOIN grouped h ON g.lang = h.lang AND g.source != h.source
  LEFT JOIN shares a ON (a.lang, a.source) = (g.lang, g.source)
  LEFT JOIN shares b ON (b.lang, b.source, b.term) = (h.lang, h.source, a.term)
  GROUP BY ALL
  UNION ALL
  SELECT lang, source, 'term', term, ((p - q) * (p - q) // q)::BIGINT FROM shares WHERE n > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM found QUALIFY part = 'pair' OR rank <= 200
"""
