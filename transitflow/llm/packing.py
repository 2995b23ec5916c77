"""Packing documents into training sequences of several permitted lengths.

Each task packs its own documents best-fit decreasing: a piece goes to the open
bin that it fills most closely.  If none has room, the bin size opens that
costs least per word it can expect to hold.  In the end every bin shrinks to
the smallest permitted length that holds its contents.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.llm.common import WORD, word_count
from transitflow.sources.tables import read_table

CAPACITIES = (512, 1024, 2048, 4096, 8192)


class Piece(NamedTuple):
    size: int
    doc: int
    start: int


def bin_cost(capacity: int) -> float:
    """Cost of training on one sequence: a part that grows with its length and
    attention, which grows with the square."""
    return capacity + capacity**2 / 8192


def pack(sizes: list[int], capacities: tuple[int, ...] = CAPACITIES, cost=bin_cost) -> list[tuple[int, int, int, int, int, int]]:
    """(document, start, size, bin, offset in the bin, bin capacity) per piece.

    A document longer than the largest capacity is cut into full bins and a
    rest.  Empty documents take no bin.
    """
    capacities = tuple(sorted(capacities))
    largest = capacities[-1]
    pieces = [
        Piece(min(largest, size - start), doc, start)
        for doc, size in enumerate(sizes)
        for start in range(0, size, largest)
    ]
    pieces.sort(key=lambda p: (-p.size, p.doc, p.start))
    waiting = sum(p.size for p in pieces)
    room: list[tuple[int, int]] = []
    filled: list[int] = []
    placed = []
    for piece in pieces:
        at = bisect_left(room, (piece.size, -1))
        if at < len(room):
            left, number = room.pop(at)
        else:
            fitting = [c for c in capacities if c >= piece.size]
            left = min(fitting, key=lambda c: (cost(c) / min(c, waiting), c))
            number = len(filled)
            filled.append(0)
        placed.append((*piece, number, filled[number]))
        filled[number] += piece.size
        waiting -= piece.size
        if left > piece.size:
            insort(room, (left - piece.size, number))
    final = [capacities[bisect_left(capacities, size)] for size in filled]
    return [(doc, start, size, number, offset, final[number]) for size, doc, start, number, offset in placed]


def cut(text: str, words: int) -> list[str]:
    """``text`` in parts of ``words`` words; joined, they give the text again."""
    begins = [m.start() for m in islice(re.finditer(WORD, text), words, None, words)]
    return [text[i:j] for i, j in zip([0, *begins], [*begins, None])]


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacities: tuple[int, ...] = CAPACITIES,
    block_docs: int = 50_000,
    block_chars: int = 50_000_000,
) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start`` and ``size`` in
    words, ``bin_id``, ``bin_offset``, ``bin_capacity`` and the piece's ``text``.

    A bin's pieces in order of ``bin_offset`` are one training sequence, and each
    row is a document boundary; they lie side by side in what a task returns.
    Documents are packed where they lie, up to ``block_docs`` or ``block_chars``
    at a time, so nothing is shuffled and memory is bounded.  Null and empty texts
    get one row of size 0 without a bin.  Repeated rows are packed as often as
    they occur.  Other input columns are ignored.
    """
    text = F.col(text_col)
    sized = docs.select(F.col(id_col).alias("doc_id"), word_count(text).alias("size"), text.alias("text"))
    schema = "doc_id long, start long, size long, bin_id long, bin_offset long, bin_capacity int, text string"
    columns = [c.split()[0] for c in schema.split(", ")]
    largest = max(capacities)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first_bin = TaskContext.get().partitionId() << 40

        def packed(waiting: list[pd.DataFrame]) -> pd.DataFrame:
            nonlocal first_bin
            block = pd.concat(waiting, ignore_index=True)
            ids, texts = block["doc_id"].astype("Int64"), block["text"].tolist()
            out = pd.DataFrame(pack(block["size"].tolist(), capacities), columns=["doc", *columns[1:-1]], dtype="Int64")
            out["bin_id"] += first_bin
            first_bin += len(out)
            empty = block.index[block["size"] == 0].to_series().reset_index(drop=True)
            rest = pd.DataFrame({"doc": empty, "start": 0, "size": 0}, dtype="Int64")
            out = pd.concat([out.sort_values(["bin_id", "bin_offset"]), rest], ignore_index=True)
            parts = {doc: cut(texts[doc], largest) for doc in block.index[block["size"] > largest]}
            out["text"] = [parts[d][s // largest] if d in parts else texts[d] for d, s in zip(out["doc"], out["start"])]
            out["doc_id"] = ids.take(out["doc"].astype("int64")).array
            return out[columns]

        waiting, count, chars = [], 0, 0
        for batch in batches:
            lengths = batch["text"].str.len().fillna(0).cumsum().to_numpy()
            at = 0
            while at < len(batch):
                before = lengths[at - 1] if at else 0
                room = lengths.searchsorted(before + block_chars - chars) + 1
                end = int(min(room, at + block_docs - count, len(batch)))
                waiting.append(batch[at:end])
                count, chars, at = count + end - at, chars + lengths[end - 1] - before, end
                if count >= block_docs or chars >= block_chars:
                    yield packed(waiting)
                    waiting, count, chars = [], 0, 0
        if count:
            yield packed(waiting)

    return sized.mapInPandas(run, schema)


def document_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 512 to 8,192 words."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
