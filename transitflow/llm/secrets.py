"""Secrets in text: assigned passwords and tokens, access keys, hex keys and
other random strings.

Words and names take few tokens of a language vocabulary for their length,
random strings take many.  Runs of key characters with few characters per
token are therefore reported, once digests of known lengths, UUIDs and plain
numbers are ruled out.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import TYPE_CHECKING

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.llm.common import packed, unpacked
from transitflow.llm.personal_data import span_list
from transitflow.sources.tables import read_table

if TYPE_CHECKING:
    import tiktoken

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")
KEYWORDS = ("passw", "secret", "token", "api_key", "apikey")
ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
RUN = re.compile(r"[A-Za-z0-9+/_.=-]{20,}")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Hex digests (MD5, SHA-1, SHA-2), UUIDs and plain numbers.
KNOWN = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    r"|[0-9]+(?:[-_/=+][0-9]+)*",
    re.IGNORECASE,
)
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(2)
def vocabulary(ranks_file: str) -> tiktoken.Encoding:
    import tiktoken  # only this module needs it, and only where secrets are looked for

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def chars_per_token(text: str, encoding: tiktoken.Encoding, piece: int = 4096) -> float:
    """Characters per token; endless runs are encoded piece by piece."""
    tokens = sum(len(encoding.encode_ordinary(text[i : i + piece])) for i in range(0, len(text), piece))
    return len(text) / tokens


def find_secrets(text: str, encoding: tiktoken.Encoding, most_chars_per_token: float) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each secret, by start and then kind."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in KEYWORDS):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    for run in RUN.finditer(text):
        start, end = run.span()
        keys = [(*m.span(), "access") for m in ACCESS.finditer(text, start, end) if len(m[0]) >= 20]
        keys += [(*m.span(), "hex") for m in HEX.finditer(text, start, end)]
        found += keys
        for key_start, key_end, _ in [*sorted(keys), (end, end, "")]:
            found += [
                (*m.span(), "random")
                for m in CANDIDATE.finditer(text, start, key_start)
                if not KNOWN.fullmatch(m[0]) and chars_per_token(m[0], encoding) <= most_chars_per_token
            ]
            start = max(start, key_end)
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def scan_secrets(
    docs: DataFrame,
    ranks: str | None = None,
    text_col: str = "text",
    most_chars_per_token: float = 1.8,
) -> DataFrame:
    """Add ``findings`` to ``docs``: kind, start and end (code points, end not
    included) of each secret.

    ``ranks`` is a file of token ranks on every executor, by default
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.  Null and
    empty texts have no findings.  Kinds may overlap each other, matches of one
    kind don't.  An input column named ``findings`` is replaced.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    @F.pandas_udf("array<struct<start:int,end:int,kind:string>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = vocabulary(ranks)
        for batch in batches:
            yield pd.Series(
                [
                    [{"start": a, "end": b, "kind": k} for a, b, k in find_secrets(t or "", encoding, most_chars_per_token)]
                    for t in batch
                ]
            )

    rows = docs.select(packed(docs).alias("row"), scan(F.col(text_col)).alias("findings"))
    return unpacked(rows, docs.columns, {"findings": F.col("findings")})


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts, positions and a digest of the
    positions of the three base kinds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    base = F.filter("findings", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda k: F.size(F.filter("findings", lambda s: s["kind"] == k)).cast("long")
    return scan_secrets(docs).select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("findings")).alias("spans"),
    )
