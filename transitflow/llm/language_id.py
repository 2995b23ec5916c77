"""Language identification by cross-parsing entropy.

A suffix automaton of sample text per language finds, from any position of a
new text, the longest stretch that also occurs in that sample.  Parsing the
text into such stretches takes few phrases in the right language and many in
the others.  A phrase costs about log2(sample length) bits, so the language
with the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.llm.common import held_out
from transitflow.sources.tables import read_table

UNDETERMINED = "und"


class CrossParser(NamedTuple):
    """Automata of all languages in one hash table of transitions.

    ``keys`` holds state x number of letters + letter, or -1; ``targets`` the
    state that this step leads to.  ``starts`` has the state behind each letter
    that begins a phrase, per language.
    """

    languages: list[str]
    letters: np.ndarray
    keys: np.ndarray
    targets: np.ndarray
    starts: np.ndarray
    roots: np.ndarray
    phrase_bits: np.ndarray


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads every substring."""
    edges: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes:
        new = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in edges[p]:
            edges[p][c] = new
            p = link[p]
        if p >= 0:
            q = edges[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                twin = len(edges)
                edges.append(dict(edges[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = twin
                while p >= 0 and edges[p].get(c) == q:
                    edges[p][c] = twin
                    p = link[p]
        last = new
    return edges


def build_parser(samples: dict[str, str]) -> CrossParser:
    """Automata for one sample text per language; every letter of the samples
    has a number of its own."""
    known = sorted({c for text in samples.values() for c in text.lower() if c.isalpha()})
    width = len(known) + 2  # 0: anything but a letter, last: letters outside the samples
    letters = np.zeros(0x110000, np.int32)
    letters[[i for i in range(0x110000) if chr(i).isalpha()]] = width - 1
    for i, c in enumerate(known, 1):
        letters[ord(c)] = i
        if len(c.upper()) == 1:
            letters[ord(c.upper())] = i
    keys, targets, roots, bits, first = [], [], [], [], 0
    starts = np.zeros((len(samples), width), np.int64)
    for n, text in enumerate(samples.values()):
        codes = _squeezed(letters[_points(text)])
        edges = suffix_automaton(codes.tolist())
        starts[n] = first
        for c, s in edges[0].items():
            starts[n, c] = first + s
        keys += [(first + i) * width + c for i, out in enumerate(edges) for c in out]
        targets += [first + s for out in edges for s in out.values()]
        roots.append(first)
        bits.append(np.log2(len(codes) + 2))
        first += len(edges)
    kind = np.int32 if first * width < 2**31 else np.int64
    table = hash_table(np.array(keys, kind), np.array(targets, kind))
    return CrossParser(list(samples), letters, *table, starts.astype(kind), np.array(roots, kind), np.array(bits))


def _slots(keys: np.ndarray, size: int) -> np.ndarray:
    """First place of each key in a table whose size is a power of two."""
    mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(65 - size.bit_length())).astype(np.int64)


def hash_table(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values at their places; a key whose place is taken lies in the
    next free one."""
    size = 1 << max(4, (4 * len(keys)).bit_length())
    placed, held = np.full(size, -1, keys.dtype), np.zeros(size, values.dtype)
    waiting, slots = np.arange(len(keys)), _slots(keys, size)
    while len(waiting):
        free = placed[slots] == -1
        placed[slots[free]] = keys[waiting[free]]
        settled = placed[slots] == keys[waiting]
        held[slots[settled]] = values[waiting[settled]]
        waiting, slots = waiting[~settled], (slots[~settled] + 1) & (size - 1)
    return placed, held


def look_up(keys: np.ndarray, placed: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Value of each key, or -1."""
    slots = _slots(keys, len(placed))
    there = placed[slots]
    found = np.where(there == keys, held[slots], keys.dtype.type(-1))
    at = np.flatnonzero((there != keys) & (there != -1))
    while len(at):
        slots[at] = (slots[at] + 1) & (len(placed) - 1)
        there = placed[slots[at]]
        hit = there == keys[at]
        found[at[hit]] = held[slots[at[hit]]]
        at = at[~hit & (there != -1)]
    return found


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _squeezed(codes: np.ndarray) -> np.ndarray:
    """Without repeated gaps between words."""
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 0) | (codes[:-1] != 0)
    return codes[keep]


def phrase_counts(texts: list[str], parser: CrossParser, stretch: int = 1024) -> np.ndarray:
    """Phrases per text and language.

    Whole texts are parsed, in stretches side by side; the end of a stretch
    also ends its phrase.
    """
    coded = [_squeezed(parser.letters[_points(t)]) for t in texts]
    sizes = np.array([len(c) for c in coded], np.int64)
    codes = np.concatenate([*coded, np.zeros(1, np.int32)])
    pieces = -(-sizes // stretch)
    owner = np.repeat(np.arange(len(texts)), pieces)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = (np.cumsum(sizes) - sizes)[owner] + nth * stretch
    length = np.minimum(sizes[owner] - nth * stretch, stretch)
    order = np.argsort(-length, kind="stable")
    owner, begin, length = owner[order], begin[order], length[order]
    state = np.repeat(parser.roots[:, None], len(owner), axis=1)
    width = parser.starts.shape[1]
    phrases = np.ones(state.shape, np.int32)
    active = np.searchsorted(-length, -np.arange(stretch), "left")
    for i, n in enumerate(active):
        if not n:
            break
        letter = codes[begin[:n] + i]
        step = look_up((state[:, :n] * width + letter).ravel(), parser.keys, parser.targets).reshape(-1, n)
        ended = step < 0
        phrases[:, :n] += ended
        state[:, :n] = np.where(ended, parser.starts[:, letter], step)
    return np.stack([np.bincount(owner, p, len(texts)) for p in phrases], axis=1)


def identify(texts: list[str], parser: CrossParser) -> tuple[list[str], np.ndarray]:
    """Best language and its share of the probability, for each text."""
    cost = phrase_counts(texts, parser) * parser.phrase_bits
    best = cost.argmin(axis=1)
    gap = np.minimum(cost - cost.min(axis=1, keepdims=True), 1000)
    score = 1 / np.exp2(-gap).sum(axis=1)
    lettered = [any(c.isalpha() for c in t) for t in texts]
    names = [parser.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]
    return names, np.where(lettered, score, 0.0)


def language_samples(
    labelled: DataFrame, text_col: str, lang_col: str, sample_docs: int, sample_chars: int
) -> dict[str, str]:
    """Sample text per language: from each of ``sample_docs`` hash buckets one
    document, of which ``sample_chars`` characters.  This bounds what reaches
    the driver to a few dozen kilobytes per language."""
    text = F.col(text_col)
    order = F.xxhash64(text)
    rows = (
        labelled.where(text.rlike(r"\p{L}") & F.col(lang_col).isNotNull())
        .groupBy(F.col(lang_col).alias("lang"), F.pmod(order, F.lit(sample_docs)).alias("bucket"))
        .agg(F.min_by(F.substring(text, 1, sample_chars), order).alias("sample"))
        .orderBy("lang", "bucket")
        .collect()
    )
    samples: dict[str, str] = {}
    for r in rows:
        samples[r["lang"]] = samples.get(r["lang"], "") + r["sample"] + "\n"
    return samples


def identify_languages(
    docs: DataFrame,
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_docs: int = 32,
    sample_chars: int = 800,
    batch_chars: int = 4_000_000,
) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to ``docs``.

    ``labelled`` gives the sample texts; rows without a language or a letter
    teach nothing.  A null text or one without letters gets ``und`` and 0, and
    so does every text when no sample exists.  Texts of any length are parsed
    whole.  Input columns named like a result are replaced.
    """
    samples = language_samples(labelled, text_col, lang_col, sample_docs, sample_chars)
    if not samples:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "lang_score": F.lit(0.0)})
    parser = docs.sparkSession.sparkContext.broadcast(build_parser(samples))

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = ["" if t is None else t for t in batch]
            names, scores, first, chars = [], [], 0, 0
            for i, t in enumerate(texts, 1):
                chars += len(t)
                if chars >= batch_chars or i == len(texts):
                    some, shares = identify(texts[first:i], parser.value)
                    names += some
                    scores.append(shares)
                    first, chars = i, 0
            yield pd.DataFrame({"lang": names, "score": np.concatenate(scores) if scores else []})

    found = predict(F.col(text_col))
    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "lang_score")]
    return docs.select(*rest, found.alias("_found")).select(
        *rest, F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("lang_score")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    known = docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    return identify_languages(docs.select("doc_id", "text"), known).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )
