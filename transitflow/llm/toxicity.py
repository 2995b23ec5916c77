"""Toxicity scores from a lexicon, its misspellings and their context.

The lexicon is a trie of given terms and of word stems that labelled documents
show to be abusive.  Running the Levenshtein automata of the terms over that
trie gives one deterministic automaton, which reads whole texts and stops at
every word that is a term, a near miss of one, or begins with a stem.  Near
misses that labelled documents use without abuse are ordinary words.  The words
around such a hit tell abuse from quotation.  How often documents of
each level of abuse are labelled toxic turns the level into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.llm.common import held_out, packed, stored, unpacked
from transitflow.sources.tables import read_table

# English terms of personal abuse.  A job for other languages passes its own.
LEXICON = (
    "asshole", "bastard", "bitch", "bullshit", "clown", "degenerate", "disgusting", "dumbass", "fuck",
    "fucking", "idiot", "idiotic", "idiots", "imbecile", "loser", "losers", "lowlife", "moron", "moronic", "morons",
    "pathetic", "retard", "scum", "scumbag", "shit", "slut", "stupid", "stupidity", "subhuman", "trash", "vermin",
    "worthless",
)
# Words near a hit that report or quote it, and words that address someone.
REPORTS = frozenset("called calling mean meaning quote quoted quotes said say saying says term word words wrote".split())
ADDRESSES = frozenset("u ur ya you your youre yours yourself".split())
QUOTES = "\"'«»“”„‘’`"
# Scores of hits are multiples of an eighth, and so are the levels of abuse.
PARTS = 8


class Spotter(NamedTuple):
    """Automaton of a lexicon; ``steps`` holds twice the next state, plus one
    where a word that counts as a hit has just ended."""

    terms: frozenset[str]
    stems: tuple[str, ...]
    classes: np.ndarray
    steps: np.ndarray
    start: int
    longest: int


def edits_allowed(term: str) -> int:
    return 0 if len(term) < 4 else 1


def build_spotter(
    lexicon: tuple[str, ...] = LEXICON, stems: tuple[str, ...] = (), ordinary: tuple[str, ...] = ()
) -> Spotter:
    """Automaton that accepts each term, each word that begins with a stem, and
    words one edit away from a term of four letters or more that start with its
    first letter and aren't ordinary.  Swapped neighbours are one edit."""
    terms = {t.lower() for t in lexicon if t.isalnum()}
    trie: list[dict[str, int]] = [{}]
    budget, ends = [0], [-1]

    def add(word: str) -> list[int]:
        path = [0]
        for c in word:
            if c not in trie[path[-1]]:
                trie[path[-1]][c] = len(trie)
                trie.append({})
                budget.append(-1)
                ends.append(-1)
            path.append(trie[path[-1]][c])
        return path

    for term in sorted(terms):
        path = add(term)
        ends[path[-1]] = edits_allowed(term)
        for node in path[1:]:
            budget[node] = max(budget[node], edits_allowed(term))
    skipped = {add(word)[-1] for word in ordinary if word not in terms}
    opened = {add(stem)[-1] for stem in sorted(stems)}
    letters = sorted({c for node in trie for c in node})
    # Behind the second of two neighbours a node of its own waits for the first.
    swaps: list[dict[str, list[int]]] = [{} for _ in trie]
    for node, waiting in enumerate(swaps):
        for first, child in list(trie[node].items()) if node else []:
            for second, target in trie[child].items():
                if first != second and budget[target] > 0:
                    waiting.setdefault(second, []).append(len(trie))
                    trie.append({first: target})
                    budget.append(budget[target])
                    ends.append(-1)
    width = len(letters) + 2  # 0: between words, last: any other letter or digit
    classes = np.zeros(0x110000, np.uint8)
    place = {c: i for i, c in enumerate(letters, 1)}
    for i in range(0x110000):
        if chr(i).isalnum():
            classes[i] = place.get(chr(i).lower(), width - 1)
    any_ending = frozenset({(-1, 0)})

    def after(state: frozenset[tuple[int, int]], c: str | None) -> frozenset[tuple[int, int]]:
        """Trie nodes with the fewest edits that reach them: a match, a
        changed letter, an added letter, a match behind a missing one, or the
        first half of a swap."""
        if state == any_ending:
            return state
        best: dict[int, int] = {}
        for node, edits in state:
            reached = [(trie[node][c], edits)] if c in trie[node] else []
            if node and edits < budget[node]:
                reached.append((node, edits + 1))
                reached += [(n, edits + 1) for n in (swaps[node].get(c, []) if node < len(swaps) else [])]
                for child in trie[node].values():
                    reached.append((child, edits + 1))
                    if c in trie[child]:
                        reached.append((trie[child][c], edits + 1))
            for n, e in reached:
                if e == 0 or e <= budget[n]:
                    best[n] = min(e, best.get(n, e))
        return any_ending if any(e == 0 and n in opened for n, e in best.items()) else frozenset(best.items())

    def hit(state: frozenset[tuple[int, int]]) -> bool:
        if state == any_ending:
            return True
        if any(n in skipped and e == 0 for n, e in state):
            return False
        last_missing = any(e < ends[child] for n, e in state if n for child in trie[n].values())
        return last_missing or any(e <= ends[n] for n, e in state)

    start = frozenset({(0, 0)})
    numbers, todo, table = {start: 0, frozenset(): 1}, [start, frozenset()], []
    for state in todo:
        row = [int(state != start and hit(state))]
        for c in [*letters, None]:
            target = after(state, c)
            if target not in numbers:
                numbers[target] = len(numbers)
                todo.append(target)
            row.append(2 * numbers[target])
        table.append(row)
    steps = np.array(table, np.int64)
    steps = (steps >> 1) * width * 2 + (steps & 1)
    longest = max(map(len, [*terms, *stems, *ordinary])) + 2
    return Spotter(frozenset(terms), tuple(stems), classes, steps.ravel().astype(np.int32), 0, longest)


def abusive_stems(
    texts: DataFrame, most_stems: int = 500, shortest: int = 3, longest: int = 10, least_share: float = 0.8
) -> tuple[str, ...]:
    """Beginnings of words that mark toxic documents.

    ``texts`` has ``text`` and ``label`` (0 or 1); copies count once.  A stem
    qualifies when at least ``least_share`` of the documents that use it are
    toxic and chance would hardly show that for any of all stems.  It gives way
    to a longer stem that covers nearly the same documents, and otherwise
    stands for all longer ones.
    """
    distinct = stored(texts.groupBy("text").agg(F.max("label").alias("label")), "labelled")
    toxic, n = distinct.select(F.sum("label"), F.count(F.lit(1))).first()
    if not toxic:
        return ()
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    begins = lambda word, most: F.transform(
        F.sequence(F.lit(shortest), F.least(F.length(word), F.lit(most))), lambda n: F.substring(word, F.lit(1), n)
    )
    long_words = F.filter(words, lambda w: F.length(w) >= shortest)
    stems = F.array_distinct(F.flatten(F.transform(long_words, lambda w: begins(w, longest))))
    counts = stored(
        distinct.select("label", F.explode(stems).alias("stem"))
        .groupBy("stem")
        .agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n"))
        .where("toxic >= 3"),
        "stems",
    )
    evidence = F.col("toxic") * F.log(F.col("toxic") / F.col("n") * (n / toxic))
    chosen = counts.withColumn("evidence", evidence).where(
        (F.col("toxic") >= least_share * F.col("n")) & (F.col("evidence") > math.log(counts.count() + 1) + 3)
    )
    longer = chosen.groupBy(F.expr("substring(stem, 1, length(stem) - 1)").alias("parent")).agg(
        F.max("toxic").alias("covered")
    )
    general = stored(
        chosen.join(longer, F.col("stem") == F.col("parent"), "left")
        .where(F.coalesce("covered", F.lit(0)) < 0.8 * F.col("toxic"))
        .select("stem", "evidence"),
        "stems",
    )
    shorter = general.select("stem", F.explode(begins(F.col("stem"), longest)).alias("start")).where("start <> stem")
    covered = shorter.join(general.select(F.col("stem").alias("start")), "start").select("stem")
    rows = general.join(covered, "stem", "left_anti").orderBy(F.desc("evidence"), "stem").limit(most_stems).collect()
    return tuple(r["stem"] for r in rows)


def find_hits(texts: list[str], spotter: Spotter, stretch: int = 1024) -> list[tuple[int, int, int]]:
    """(text, start, end) of every word that is a term or near one.

    All texts are read at once in stretches that begin between words.  Behind
    ``spotter.longest`` letters a word's fate is sealed, so the rest is skipped.
    """
    joined = " " + " ".join(texts) + " "
    codes = spotter.classes[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    gaps = np.flatnonzero(codes == 0)
    letter = np.arange(len(codes)) - np.repeat(gaps, np.diff(gaps, append=len(codes)))
    read = np.flatnonzero(letter <= spotter.longest)
    codes = codes[read]
    breaks = np.flatnonzero(codes == 0)
    begin = np.unique(breaks[np.searchsorted(breaks, np.arange(0, len(codes), stretch))])
    length = np.diff(np.append(begin, len(codes) - 1)) + 1  # up to the gap that ends the last word
    order = np.argsort(-length, kind="stable")
    begin, length = begin[order], length[order]
    state = np.full(len(begin), spotter.start, np.int32)
    ends = []
    active = np.searchsorted(-length, -np.arange(length[0]), "left")
    for i, n in enumerate(active):
        step = spotter.steps[state[:n] + codes[begin[:n] + i]]
        found = np.flatnonzero(step & 1)
        if len(found):
            ends.append(begin[found] + i)
        state[:n] = step >> 1
    if not ends:
        return []
    end = read[np.sort(np.concatenate(ends))]
    start = gaps[np.searchsorted(gaps, end) - 1] + 1
    offsets = np.cumsum([1, *[len(t) + 1 for t in texts]])
    text = np.searchsorted(offsets, start, "right") - 1
    return list(zip(text.tolist(), (start - offsets[text]).tolist(), (end - offsets[text]).tolist()))


def is_sure(word: str, spotter: Spotter) -> bool:
    """Whether a hit is a term or begins with a stem, not just near a term."""
    return word in spotter.terms or word.startswith(spotter.stems)


def context_score(text: str, start: int, end: int, spotter: Spotter, window: int = 60) -> float:
    """How abusive one hit is: 1 for a term or stem, 0.5 for a misspelling; less in
    quotation marks or beside words that report speech, more beside words that
    address someone."""
    score = 1.0 if is_sure(text[start:end].lower(), spotter) else 0.5
    before, after = text[max(0, start - window) : start], text[end : end + window]
    words = re.findall(r"\w+", f"{before} ; {after}".lower().replace("'", ""))
    if (before[-1:] in QUOTES and before and after[:1] in QUOTES and after) or not REPORTS.isdisjoint(words):
        score *= 0.5
    if not ADDRESSES.isdisjoint(words):
        score *= 1.5
    return score


def abuse_found(docs: DataFrame, text_col: str, lexicon: Spotter, batch_chars: int) -> DataFrame:
    """Packed rows with ``sure``, the sum of the scores of terms and stems, and
    ``near``, the sum for each near miss."""
    spotter = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("sure double, near array<struct<word:string,score:double>>")
    def abuse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = ["" if t is None else t for t in batch]
            sure, near, first, chars = np.zeros(len(texts)), [{} for _ in texts], 0, 0
            for i, t in enumerate(texts, 1):
                chars += len(t)
                if chars >= batch_chars or i == len(texts):
                    for k, start, end in find_hits(texts[first:i], spotter.value):
                        text, words = texts[first + k], near[first + k]
                        word, score = text[start:end].lower(), context_score(text, start, end, spotter.value)
                        if is_sure(word, spotter.value):
                            sure[first + k] += score
                        else:
                            words[word] = words.get(word, 0.0) + score
                    first, chars = i, 0
            yield pd.DataFrame({"sure": sure, "near": [[{"word": w, "score": s} for w, s in n.items()] for n in near]})

    found = docs.select(packed(docs).alias("row"), abuse(F.col(text_col)).alias("found"))
    return found.select("row", "found.sure", "found.near")


def ordinary_words(found: DataFrame, known: DataFrame, id_col: str) -> list[str]:
    """Near misses that mark no abuse: of the labelled documents that use them,
    at most half are toxic, or no more than of all labelled documents."""
    share = max(known.agg(F.avg("label")).first()[0] or 0.0, 0.5)
    words = found.where(F.size("near") > 0).select(
        F.col(f"row.`{id_col}`").alias("known_id"), F.col("near.word").alias("words")
    )
    counts = (
        words.join(known, "known_id")
        .select("label", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n"))
    )
    return [r["word"] for r in counts.where(F.col("toxic") <= F.col("n") * share).collect()]


def _scored(
    docs: DataFrame,
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lexicon: tuple[str, ...] = LEXICON,
    threshold: float = 0.3,
    steps: int = 8,
    sample_docs: int = 10_000,
    batch_chars: int = 4_000_000,
) -> DataFrame:
    """Packed rows with their score; see ``score_toxicity``.

    Stems are learnt from about ``sample_docs`` labelled documents, drawn by a
    hash of their ids; ordinary words come from all labelled documents.  Only
    stems, ordinary words and one row of counts per level reach the driver.
    """
    known = labelled.where("toxic IN (0, 1)").select(F.col(id_col).alias("known_id"), F.col("toxic").alias("label"))
    share = sample_docs / max(known.count(), 1)
    drawn = known.where(F.pmod(F.xxhash64("known_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select(F.col(id_col).alias("known_id"), F.col(text_col).alias("text")).join(drawn, "known_id")
    spotter = build_spotter(lexicon, abusive_stems(texts.select("text", "label")))
    found = stored(abuse_found(docs, text_col, spotter, batch_chars), "abuse")
    ordinary = ordinary_words(found, known, id_col)
    misspelt = F.filter("near", lambda w: ~w["word"].isin(ordinary))
    abuse = F.aggregate(misspelt, F.col("sure"), lambda total, w: total + w["score"])
    scored = found.select("row", F.round(F.least(abuse, F.lit(steps)) * PARTS).cast("int").alias("level"))
    counts = (
        scored.select(F.col(f"row.`{id_col}`").alias("id"), "level")
        .join(known, F.col("id") == F.col("known_id"))
        .groupBy("level")
        .agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n"))
        .collect()
    )
    rates = level_rates({r["level"]: (r["toxic"], r["n"]) for r in counts}, steps)
    score = F.element_at(F.array(*[F.lit(r) for r in rates]), F.col("level") + 1)
    return scored.select("row", score.alias("toxic_score"), (score >= threshold).cast("int").alias("toxic"))


def score_toxicity(docs: DataFrame, labelled: DataFrame, **options) -> DataFrame:
    """Add ``toxic_score`` (0 to 1) and ``toxic`` (1 at the threshold) to ``docs``.

    ``labelled`` has an id and ``toxic`` (0 or 1) for some documents.  The
    level of abuse is exact up to ``steps`` plain insults, and the share of toxic
    labels at each, never falling with the level, is the score.  Null and empty
    texts have level 0.  Without any label, level 0 scores 0, each higher level
    more, and one plain insult 0.5.  Repeated rows get equal scores.  Input columns named like a
    result are replaced.  ``options`` are those of ``_scored``.
    """
    scored = _scored(docs, labelled, **options)
    return unpacked(scored, docs.columns, {c: F.col(c) for c in ("toxic_score", "toxic")})


def drop_toxic(docs: DataFrame, labelled: DataFrame, **options) -> DataFrame:
    """``docs`` without those that score as toxic."""
    return unpacked(_scored(docs, labelled, **options).where("toxic = 0"), docs.columns, {})


def level_rates(counts: dict[int, tuple[int, int]], steps: int) -> list[float]:
    """Share of toxic labels per level, up to ``steps`` plain insults; two prior
    rows per level steady small counts, and falling rates are pooled."""
    blocks: list[list[float]] = []
    for level in range(steps * PARTS + 1):
        toxic, n = counts.get(level, (0, 0))
        prior = level**2 / (level**2 + PARTS**2)
        blocks.append([toxic + 2 * prior, n + 2, 1])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] > blocks[-1][0] / blocks[-1][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return [toxic / n for toxic, n, width in blocks for _ in range(int(width))]


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    return score_toxicity(docs, labels).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxic_score").alias("score"),
        F.col("toxic").alias("predicted"),
    )
