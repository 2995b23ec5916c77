"""Alignment of two tokenizers' tokens on the same texts.

Tokens of both sides that overlap belong together.  Every token points to the
farthest-right token that overlaps it; doubling these pointers leads each one
to the last token of its group, which names the group.  Links, the overlapping
pairs of tokens, are then scored by how often the pair occurs in the corpus.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitflow.llm.common import packed, stored, unpacked
from transitflow.sources.tables import read_table

# A space and what follows, up to the next space after something visible.
WORDS = re.compile(r" [^ ]*(?:(?<=\s) [^ ]*)*")
WHOLE = re.compile(r".+", re.DOTALL)

LINK = "struct<a_id:int,b_id:int,n:int>"
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
ALIGNMENT = f"struct<n_a:long,n_b:long,n_groups:long,n_links:long,groups:string,links:array<{LINK}>>"


def byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary:
    visible Latin-1 characters for themselves, the others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class TokenizerPair:
    """The two tokenizers, with the bytes of each of their tokens."""

    def __init__(self, byte_file: str, piece_file: str, most_known: int = 2**17):
        import sentencepiece
        import tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.a = tokenizers.Tokenizer.from_file(byte_file)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        alphabet = byte_level_alphabet()
        special = self.a.get_added_tokens_decoder()
        self.a_bytes = [
            token.encode() if i in special else bytes(map(alphabet.__getitem__, token))
            for i in range(self.a.get_vocab_size())
            for token in [self.a.id_to_token(i)]
        ]
        self.b_bytes = [
            bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i in range(self.b.vocab_size())
            for piece in [self.b.id_to_piece(i)]
        ]
        self.a_lengths, self.b_lengths = (np.array([*map(len, side)]) for side in (self.a_bytes, self.b_bytes))
        # Tokens end before a space, unless a piece of the vocabulary runs on past one.
        self.words = WORDS if all("▁" not in self.b.id_to_piece(i).lstrip("▁") for i in range(self.b.vocab_size())) else WHOLE
        # Ids as text, with the sign that follows: within a group's side, or at its end.
        self.a_words = np.array([f"{i}{sign}" for sign in ",|" for i in range(len(self.a_bytes))], object)
        self.b_words = np.array([f"{i}{sign}" for sign in ",;" for i in range(len(self.b_bytes))], object)

        self.most_known = most_known
        self._forget()

    def _forget(self) -> None:
        """Start with no known words."""
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts, self.links = np.zeros((4, 0), np.int64), np.zeros((3, 0), np.int64)

    def align(self, texts: list[str]) -> pa.StructArray:
        """Each text's tokens, groups and links, from those of its words.

        Both sides end a token where a word ends, so a word is aligned when it
        is first met; the latest ``most_known`` words or so are remembered."""
        if len(self.known) > self.most_known:
            self._forget()
        words, before = self.known, len(self.known)
        split = [self.words.findall(f" {text}") if text else [] for text in texts]
        word = np.fromiter((words.setdefault(w, len(words)) for text in split for w in text), np.int64)
        text = np.repeat(np.arange(len(texts)), [*map(len, split)])
        counts, groups, links = self._align_words(list(islice(words, before, None)))
        self.counts = known = np.concatenate([self.counts, counts], axis=1)
        self.groups += groups
        self.links = np.concatenate([self.links, links + [[before], [0], [0]]], axis=1)
        missing = np.zeros(len(texts), bool)
        missing[text[known[0, word] == 0]] = True
        word, text = word[~missing[text]], text[~missing[text]]

        counts = [pa.array(np.bincount(text, n[word], len(texts)).astype(np.int64)) for n in known]
        ends = np.searchsorted(text, np.arange(len(texts) + 1)).tolist()
        parts = list(map(self.groups.__getitem__, word.tolist()))
        grouped = [";".join(parts[start:end]) for start, end in zip(ends, ends[1:])]

        pair_word, pair_a, pair_b = self.links
        met, times = np.unique(text * len(words) + word, return_counts=True)
        text, word = np.divmod(met, max(len(words), 1))
        starts, stops = np.searchsorted(pair_word, word), np.searchsorted(pair_word, word, "right")
        pairs = ranges(starts, stops - starts)
        text, times = (np.repeat(x, stops - starts) for x in (text, times))
        key, place = np.unique((text * len(self.a_bytes) + pair_a[pairs]) * len(self.b_bytes) + pair_b[pairs], return_inverse=True)
        times = np.bincount(place, times, len(key))
        key, b_id = np.divmod(key, len(self.b_bytes))
        text, a_id = np.divmod(key, len(self.a_bytes))
        fields = [pa.array(x.astype(np.int32)) for x in (a_id, b_id, times)]
        link_starts = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
        links = pa.ListArray.from_arrays(pa.array(link_starts), pa.StructArray.from_arrays(fields, ["a_id", "b_id", "n"]))
        return pa.StructArray.from_arrays([*counts, pa.array(grouped, pa.string()), links], [*COUNTS, "groups", "links"])

    def _encode(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Byte ends and both sides' ids, for runs of words that begin with a space.

        Words are encoded in one text.  Where that doesn't give back every
        byte, or a token runs past a word's end, the halves are tried; a single
        word for which it still fails has no tokens.
        """
        text = "".join(words)
        a = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids
        b = self.b.encode(text[1:]) if text != " " else [self.b.piece_to_id("▁")]  # adds the space itself
        data = text.encode()
        if b"".join(map(self.a_bytes.__getitem__, a)) == data == b"".join(map(self.b_bytes.__getitem__, b)):
            a, b = np.array(a, np.int64), np.array(b, np.int64)
            ends = byte_ends(words)
            if all(np.isin(ends, np.cumsum(lengths), assume_unique=True).all() for lengths in (self.a_lengths[a], self.b_lengths[b])):
                return [(ends, a, b)]
        if len(words) == 1:
            return [(np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        half = len(words) // 2
        return self._encode(words[:half]) + self._encode(words[half:])

    def _align_words(self, words: list[str], run: int = 1024) -> tuple[np.ndarray, list[str], np.ndarray]:
        """Of each word the four counts and its groups, and all words' links
        as (word, a_id, b_id)."""
        encoded = [part for i in range(0, len(words), run) for part in self._encode(words[i : i + run])]
        nothing = np.zeros(0, np.int64)
        a, b = (np.concatenate([nothing, *[part[side] for part in encoded]]) for side in (1, 2))
        # Both sides cover the same bytes, so one scale of offsets serves all words.
        sizes = np.concatenate([nothing, *[np.diff(ends, prepend=0) for ends, _, _ in encoded]])
        word_ends = np.cumsum(sizes)
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        a_word, b_word = np.searchsorted(word_ends, a_ends), np.searchsorted(word_ends, b_ends)
        a_last, b_last = group_ends(a_ends, b_ends)
        closes = b_last == np.arange(len(b))

        # An a token links with the b tokens from that over its first byte to that over its last.
        first = np.searchsorted(b_ends, a_ends - self.a_lengths[a], "right")
        n = np.searchsorted(b_ends, a_ends) - first + 1
        linked_a, linked_b = np.repeat(np.arange(len(a)), n), ranges(first, n)
        per_word = lambda of, weights=None: np.bincount(of, weights, len(words)).astype(np.int64)
        counts = np.array([per_word(a_word), per_word(b_word), per_word(b_word[closes]), per_word(a_word, n)])
        links = np.array([a_word[linked_a], a[linked_a], b[linked_b]])
        return counts, self._groups(a, b, a_last, b_last, counts[0] + counts[1]), links

    def _groups(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, counts: np.ndarray) -> list[str]:
        """Each word's groups as ``a1,a2|b1;a3|b2,b3``."""
        ends_side = lambda last: np.append(last[1:] != last[:-1], True)[: len(last)]
        words = np.concatenate(
            [self.a_words[a + len(self.a_bytes) * ends_side(a_last)], self.b_words[b + len(self.b_bytes) * ends_side(b_last)]]
        )
        order = np.argsort(np.concatenate([2 * a_last, 2 * b_last + 1]), kind="stable")
        words = words[order].tolist()
        ends = np.cumsum(counts).tolist()
        return ["".join(words[start:end])[:-1] for start, end in zip([0, *ends], ends)]


def byte_ends(words: list[str]) -> np.ndarray:
    return np.cumsum([len(word) if word.isascii() else len(word.encode()) for word in words])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The whole numbers from each start on, as many as its length, in one array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of both sides, the last ``b`` token of its group.

    The ends are increasing offsets on one scale, and both sides end together.
    Where tokens of both sides end at the same byte, a group ends.
    """
    b_over = np.searchsorted(b_ends, a_ends)  # the b token over each a token's last byte
    a_over = np.searchsorted(a_ends, b_ends)
    itself = np.arange(len(b_ends))
    leads = a_ends[a_over] > b_ends if len(b_ends) else itself.astype(bool)
    farthest = np.concatenate([np.where(leads, len(b_ends) + a_over, itself), b_over])
    while not np.array_equal(farther := farthest[farthest], farthest):
        farthest = farther
    return farthest[len(b_ends) :], farthest[: len(b_ends)]


@lru_cache(2)
def load(byte_file: str, piece_file: str) -> TokenizerPair:
    return TokenizerPair(byte_file, piece_file)


def aligned_parts(pair: TokenizerPair, batches: Iterable[pa.Array], most_chars: int) -> Iterator[pa.Array]:
    """Alignments of all texts in order, handed on whenever ``most_chars``
    characters are done: links take far more room than texts."""
    for batch in batches:
        texts, size = [], 0
        for text in batch:
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= most_chars:
                yield pair.align(texts)
                texts, size = [], 0
        if texts:
            yield pair.align(texts)


def align_tokens(docs: DataFrame, folder: str | None = None, text_col: str = "text", batch_chars: int = 2**19) -> DataFrame:
    """Add to ``docs`` how two tokenizers cut each text, given a leading space.

    ``n_a`` and ``n_b`` count the tokens, ``groups`` lists the ids of the
    smallest stretches where both end together (``a1,a2|b1;a3|b2,b3``),
    ``n_groups`` counts them, ``links`` has each pair of ids that overlap with
    its number of times in the text, and ``n_links`` their sum.  Null and empty
    texts, and texts that a tokenizer doesn't give back byte for byte, have no
    tokens.  Special tokens in a text are ordinary text.  Input columns named
    like a result are replaced.

    ``folder`` holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` on every
    executor, by default the one that TOKENIZER_DIR names.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

    @F.arrow_udf(ALIGNMENT)
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from aligned_parts(load(*files), batches, batch_chars)

    rows = docs.select(packed(docs).alias("row"), align(F.col(text_col)).alias("found"))
    names = [field.name for field in T._parse_datatype_string(ALIGNMENT)]
    return unpacked(rows, docs.columns, {name: F.col(f"found.{name}") for name in names})


def score_links(aligned: DataFrame, most_frequent: int = 2**18) -> DataFrame:
    """``aligned`` with its ``links`` scored by the whole corpus.

    ``count_sum`` adds up, over a text's links, how many links of the corpus
    join the same two ids; ``n_best`` counts the links whose pair is the most
    frequent one of its ``b_id``, ties included.  Texts without links get zeros.

    A pair that makes up at least one in ``most_frequent`` of all links is
    broadcast; there can't be more than ``most_frequent`` of them.  They cover
    nearly all links, and only the rare rest is shuffled, so no pair is hot.
    """
    aligned = stored(aligned.withColumn("row_no", F.monotonically_increasing_id()), "aligned")
    links = aligned.select("row_no", F.inline("links")).select("row_no", "b_id", pair_key().alias("pair"), "n")
    counts = stored(links.groupBy("pair", "b_id").agg(F.sum("n").alias("count")), "links")
    total = counts.agg(F.sum("count")).first()[0] or 0
    highest = counts.groupBy("b_id").agg(F.max("count").alias("highest"))  # one row for each id of a vocabulary
    counts = counts.join(F.broadcast(highest), "b_id").select(
        "pair",
        "count",
        (F.col("count") == F.col("highest")).alias("best"),
        (F.col("count") >= F.lit(total / most_frequent)).alias("frequent"),
    )
    frequent = F.broadcast(counts.where("frequent"))
    links = links.drop("b_id")
    scored = links.join(frequent, "pair").unionByName(
        links.join(frequent, "pair", "left_anti").join(counts.where("not frequent"), "pair")
    )
    scores = scored.groupBy("row_no").agg(
        F.sum(F.when(F.col("best"), F.col("n"))).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")
    )
    columns = [c for c in aligned.columns if c not in ("row_no", "links", "n_best", "count_sum")]
    zero = lambda c: F.coalesce(scores[c], F.lit(0)).cast("long").alias(c)
    return aligned.join(scores, "row_no", "left").select(*[aligned[c] for c in columns], zero("n_best"), zero("count_sum"))


def pair_key() -> Column:
    return F.shiftleft(F.col("a_id").cast("long"), 32) + F.col("b_id")


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the two tokenizers cut every document: counts, a digest of the
    groups, and how common the document's links are in all documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align_tokens(docs).select("doc_id", *COUNTS, digest.alias("groups_sha256"), "links")
    return score_links(aligned).select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")
