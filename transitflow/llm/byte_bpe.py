"""Byte-level BPE: texts to token ids and back, for any file of token ranks.

A text is split into pieces, and each different piece is merged once.  Pieces
of similar length lie together in a padded matrix, one row each.  In every
round each row merges the leftmost pair of lowest rank, found in a hash table
of all pairs that form a token, and closes the gap.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.llm.common import packed, unpacked
from transitflow.sources.tables import read_table

PIECE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Letters and numbers that Unicode added after version 16.  The rank files'
# own library does not know them yet and takes them as symbols.
NEW_LETTERS = (
    r"՘֋-֌࢏౜೜₏₝-₟꟎-꟏꟒꟔꟝꟢꟱"
    r"꭬-꭭\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE"
    r"\U00011B0A\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F"
    r"\U00012550-\U00012686\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6"
    r"\U000187F8-\U000187FF\U00018CD6-\U00018CDA\U00018D09-\U00018D20\U00018D80-\U00018DF2"
    r"\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6"
    r"\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF"
    r"\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED"
    r"\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD"
    r"\U000323B0-\U00033479\U0003D000-\U0003FC3F"
)
PIECES = regex.compile(PIECE)
PIECES_WITH_NEW_LETTERS = regex.compile(
    "(?V1)"
    + PIECE.replace(r"[^\s\p{L}\p{N}]", rf"[[^\s\p{{L}}\p{{N}}]||[{NEW_LETTERS}]]")
    .replace(r" ?\p{L}+", rf" ?[\p{{L}}--[{NEW_LETTERS}]]+")
    .replace(r" ?\p{N}+", rf" ?[\p{{N}}--[{NEW_LETTERS}]]+")
)
NEW_LETTER = regex.compile(f"[{NEW_LETTERS}]")
BEYOND_LATIN = regex.compile(r"[\u0558-\U0010FFFF]")  # where they begin
# No piece crosses the place where white space begins.
GAP = regex.compile(r"(?<=\S)(?=\s)")

NONE = np.iinfo(np.int32).max
IDS = np.dtype("<u4")


def split_pieces(text: str) -> list[str]:
    has_new = BEYOND_LATIN.search(text) and NEW_LETTER.search(text)
    return (PIECES_WITH_NEW_LETTERS if has_new else PIECES).findall(text)


def portions(text: str, chars: int) -> Iterator[str]:
    """``text`` in parts of about ``chars`` characters, cut between pieces."""
    start = 0
    while len(text) - start > chars and (gap := GAP.search(text, start + chars)):
        yield text[start : gap.start()]
        start = gap.start()
    yield text[start:]


class PairTable:
    """Hash table from pairs of token ids to the token that they form."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray, n_tokens: int):
        self.n_tokens = n_tokens
        self.bits = max(int(2 * len(left)).bit_length(), 4)
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, NONE, np.int32)
        keys = left.astype(np.int64) * n_tokens + right
        slots = self._slots(keys)
        waiting = np.arange(len(keys))
        while len(waiting):
            free = waiting[self.keys[slots[waiting]] == -1]
            placed = free[np.unique(slots[free], return_index=True)[1]]
            self.keys[slots[placed]] = keys[placed]
            self.merged[slots[placed]] = merged[placed]
            waiting = np.setdiff1d(waiting, placed)
            slots[waiting] = (slots[waiting] + 1) % len(self.keys)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        spread = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (spread >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token of each pair, or NONE."""
        keys = left * np.int64(self.n_tokens) + right
        slots = self._slots(keys)
        there = self.keys[slots]
        other = np.flatnonzero((there != keys) & (there != -1))
        while len(other):
            slots[other] = (slots[other] + 1) % len(self.keys)
            there[other] = self.keys[slots[other]]
            other = other[(there[other] != keys[other]) & (there[other] != -1)]
        return np.where(there == keys, self.merged[slots], NONE)


class ByteBpe:
    """Encoder and decoder for one file of token ranks."""

    def __init__(self, ranks_file: str, most_known: int = 2**17):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = np.array(
            [
                (ranks[token[:i]], ranks[token[i:]], rank)
                for token, rank in ranks.items()
                for i in range(1, len(token))
                if token[:i] in ranks and token[i:] in ranks
            ],
            np.int64,
        ).reshape(-1, 3)
        self.blank = max(ranks.values()) + 1  # fills the rows' ends and forms no pair
        self.pairs = PairTable(*pairs.T, self.blank + 1)
        # Tokens that can go on to form one of lower rank.
        self.may_go_lower = np.zeros(self.blank + 1, bool)
        for side in pairs.T[:2]:
            self.may_go_lower[side[pairs[:, 2] < side]] = True
        # Which pairs of bytes are tokens, and which triples occur in one.
        self.two_bytes, self.triples = np.zeros(2**16, bool), np.zeros(2**24, bool)
        for token in ranks:
            if len(token) == 2:
                self.two_bytes[int.from_bytes(token)] = True
            for i in range(len(token) - 2):
                self.triples[int.from_bytes(token[i : i + 3])] = True
        self.most_known = most_known
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str], chars: int = 2**19) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers.

        About ``chars`` characters are split at a time, so memory stays level
        for texts of any length.
        """
        encoded, waiting, size = [], [], 0
        for i, text in enumerate(texts):
            encoded.append([])
            for part in portions(text, chars):
                waiting.append((i, part))
                size += len(part)
                if size >= chars:
                    self._encode_parts(waiting, encoded)
                    waiting, size = [], 0
        self._encode_parts(waiting, encoded)
        return [b"".join(parts) for parts in encoded]

    def _encode_parts(self, parts: list[tuple[int, str]], encoded: list[list[bytes]]) -> None:
        pieces = [split_pieces(part) for _, part in parts]
        if len(self.known) > self.most_known:
            self.known.clear()
        self._learn(set().union(*pieces) - self.known.keys())
        for (i, _), split in zip(parts, pieces):
            encoded[i].append(b"".join(map(self.known.__getitem__, split)))

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces not met before."""
        whole, parts = {}, {}
        for piece in pieces:
            data = piece.encode()
            rank = self.ranks.get(data)
            if rank is not None:
                self.known[piece] = rank.to_bytes(4, "little")
            elif len(data) <= 32:
                whole[piece] = data
            else:
                parts[piece] = self.cut(data)
        merged = self._merge_by_length({*whole.values(), *chain.from_iterable(parts.values())})
        self.known.update((piece, merged[data]) for piece, data in whole.items())
        self.known.update((piece, b"".join(map(merged.__getitem__, cut))) for piece, cut in parts.items())

    def cut(self, data: bytes) -> list[bytes]:
        """A long piece in parts that no token can connect.

        A token across a cut would be just the two bytes beside it or hold
        them and one more.
        """
        values = np.frombuffer(data, np.uint8).astype(np.int64)
        pairs = values[:-1] << 8 | values[1:]
        triples = self.triples[pairs[:-1] << 8 | values[2:]]
        joined = self.two_bytes[pairs]
        joined[1:] |= triples
        joined[:-1] |= triples
        ends = [*(np.flatnonzero(~joined) + 1).tolist(), len(data)]
        return [data[start:end] for start, end in zip([0, *ends], ends)]

    def _merge_by_length(self, rows: set[bytes]) -> dict[bytes, bytes]:
        """Ids of each byte string; rows of one matrix differ little in length."""
        merged = {}
        waiting = sorted(rows, key=len)
        start = 0
        while start < len(waiting):
            longest = len(waiting[start]) * 9 // 8
            end = start + 1
            while end < len(waiting) and len(waiting[end]) <= longest and (end - start) * longest < 2**17:
                end += 1
            merged.update(zip(waiting[start:end], self.merge_rows(waiting[start:end])))
            start = end
        return merged

    def merge_rows(self, rows: list[bytes]) -> list[bytes]:
        """Ids of byte strings, all merged side by side."""
        lengths = np.array([len(row) for row in rows])
        filled = np.arange(lengths.max() + 1) < lengths[:, None]
        tokens = np.full(filled.shape, self.blank, np.int32)
        tokens[filled] = self.byte_ids[np.frombuffer(b"".join(rows), np.uint8)]
        ranks = np.full(filled.shape, NONE, np.int32)  # of the pair that begins at each place
        ranks[:, :-1] = self.pairs.find(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(len(rows), -1)
        merge = self._merge_leftmost if len(rows) > 1 else self._merge_equal
        done: list[bytes] = [b""] * len(rows)
        row_no = np.arange(len(rows))
        while len(row_no):
            over = ranks.min(axis=1) == NONE
            if over.any():
                self._finish(tokens[over], row_no[over], done)
                tokens, ranks, row_no = tokens[~over], ranks[~over], row_no[~over]
            else:
                tokens, ranks = merge(tokens, ranks)
        return done

    def _finish(self, tokens: np.ndarray, row_no: np.ndarray, done: list[bytes]) -> None:
        ends = np.cumsum((tokens != self.blank).sum(axis=1)) * IDS.itemsize
        ids = tokens[tokens != self.blank].astype(IDS).tobytes()
        start = 0
        for row, end in zip(row_no.tolist(), ends.tolist()):
            done[row] = ids[start:end]
            start = end

    def _merge_leftmost(self, tokens: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the leftmost pair of lowest rank in every row."""
        rows = np.arange(len(tokens))
        at = ranks.argmin(axis=1)
        tokens[rows, at] = ranks[rows, at]
        keep = np.ones(tokens.shape, bool)
        keep[rows, at + 1] = False
        tokens, ranks = tokens[keep].reshape(len(rows), -1), ranks[keep].reshape(len(rows), -1)
        self._rank_again(tokens, ranks, rows, at)
        return tokens, ranks

    def _merge_equal(self, tokens: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for one long row, with equal pairs further right as well.

        They would follow one by one, up to a new token that first forms
        another of lower rank with its neighbour.
        """
        lowest = ranks.min()
        at = np.flatnonzero(ranks[0] == lowest)
        # Of pairs that overlap in a run, every second one is taken.
        run_starts = np.flatnonzero(np.diff(at, prepend=-2) > 1)
        in_run = np.arange(len(at)) - np.repeat(run_starts, np.diff(run_starts, append=len(at)))
        at = at[in_run % 2 == 0]
        if self.may_go_lower[lowest]:
            new = np.full_like(at, lowest)
            lower = np.minimum(self.pairs.find(tokens[0, at - 1], new), self.pairs.find(new, tokens[0, at + 2])) < lowest
            lower[1:] |= (np.diff(at) == 2) & (self.pairs.find(new[:1], new[:1]) < lowest)
            at = at[: lower.argmax() + 1] if lower.any() else at
        tokens[0, at] = lowest
        tokens, ranks = np.delete(tokens, at + 1, axis=1), np.delete(ranks, at + 1, axis=1)
        at -= np.arange(len(at))
        self._rank_again(tokens, ranks, np.zeros_like(at), at)
        return tokens, ranks

    def _rank_again(self, tokens: np.ndarray, ranks: np.ndarray, row: np.ndarray, at: np.ndarray) -> None:
        """Ranks of the pairs on both sides of new tokens.  Rows end with a blank."""
        ranks[row, at] = self.pairs.find(tokens[row, at], tokens[row, at + 1])
        row, at = row[at > 0], at[at > 0]
        ranks[row, at - 1] = self.pairs.find(tokens[row, at - 1], tokens[row, at])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, IDS).tolist()))


@lru_cache(2)
def load(ranks_file: str) -> ByteBpe:
    return ByteBpe(ranks_file)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_texts(docs: DataFrame, ranks: str | None = None, text_col: str = "text") -> DataFrame:
    """Add ``ids`` to ``docs``: the text's token ids as little-endian unsigned
    32-bit integers, the form in which training shards store them.

    ``ranks`` is a file of token ranks on every executor, by default
    ``byte_bpe_multi_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    Null and empty texts have no ids.  Special tokens in a text are ordinary
    text.  An input column named ``ids`` is replaced.
    """
    ranks = ranks or default_ranks()

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load(ranks)
        for batch in batches:
            yield pa.array(bpe.encode(text.as_py() or "" for text in batch), pa.binary())

    rows = docs.select(packed(docs).alias("row"), encode(F.col(text_col)).alias("ids"))
    return unpacked(rows, docs.columns, {"ids": F.col("ids")})


def decode_ids(docs: DataFrame, ranks: str | None = None, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded`` to ``docs``: the bytes that the ids in ``ids_col`` stand
    for.  Null ids give no bytes; an id that the ranks lack is an error.  An
    input column named ``decoded`` is replaced."""
    ranks = ranks or default_ranks()

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load(ranks)
        for batch in batches:
            yield pa.array((bpe.decode(ids.as_py() or b"") for ids in batch), pa.binary())

    rows = docs.select(packed(docs).alias("row"), decode(F.col(ids_col)).alias("decoded"))
    return unpacked(rows, docs.columns, {"decoded": F.col("decoded")})


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of what the
    ids decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return decode_ids(encode_texts(docs).drop("text")).select(
        "doc_id",
        (F.octet_length("ids") / IDS.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
