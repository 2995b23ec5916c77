"""Encoding, decoding and aligning tokens, against the tokenizers' own libraries and plain Python."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from transitflow.llm import byte_bpe, token_alignment
from transitflow.sources.tables import read_table

# Made up for the test.
ODD_TEXTS = [
    None, "", " ", "\n\n  a", "it's  12 o'clock\t\x1c!", "<|endoftext|> <s> </s>", "é é ﬁ １ 　x", "\U0001f600的是ا",
    "՘\U0003d000 a", "a" * 70_000, "word " * 20_000, "ACGT" * 5_000, "\x00\x7f", "ends in a space ",
    "two  \n  lines \u00a0 x", " leading", "tab\t next",
]


@pytest.fixture(scope="module")
def bpe():
    return byte_bpe.load(byte_bpe.default_ranks())


@pytest.fixture(scope="module")
def library(bpe):
    return tiktoken.Encoding("ranks", pat_str=byte_bpe.PIECE, mergeable_ranks=bpe.ranks, special_tokens={})


def ids_of(encoded):
    return np.frombuffer(encoded, "<u4").tolist()


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"])) | st.text("abest' \n1é的"), max_size=5))
def test_ids_equal_the_library(bpe, library, texts):
    encoded = bpe.encode(texts, chars=20)
    assert [ids_of(e) for e in encoded] == [library.encode_ordinary(t) for t in texts]
    assert [bpe.decode(e) for e in encoded] == [t.encode() for t in texts]


def test_long_pieces_equal_the_library(bpe, library):
    random.seed(3)
    letters = ["a", "ab", "ACGT", "abcdefghijklmnopqrstuvwxyz", "的一是不了人我在"]
    texts = ["".join(random.choices(of, k=5000)) for of in letters]
    assert [ids_of(e) for e in bpe.encode(texts)] == [library.encode_ordinary(t) for t in texts]


def test_documents_are_encoded_and_decoded(spark, odd, library):
    got = {r["doc_id"]: r for r in byte_bpe.document_tokens(spark, odd).collect()}
    docs = read_table(spark, odd, "documents").collect()
    assert len(docs) == len(got)
    for row in docs:
        text = row["text"] or ""
        ids = library.encode_ordinary(text)
        digests = [hashlib.sha256(data).hexdigest() for data in (np.array(ids, "<u4").tobytes(), text.encode())]
        assert list(got[row["doc_id"]])[1:] == [len(ids), *digests]


def test_encoding_odd_rows(spark, library):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, ids string")
    found = byte_bpe.decode_ids(byte_bpe.encode_texts(docs))
    assert found.columns == ["doc_id", "text", "ids", "decoded"]
    for row in found.collect():
        assert ids_of(row["ids"]) == library.encode_ordinary(row["text"] or "")
        assert row["decoded"].decode() == (row["text"] or "")
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(docs.limit(0))).count() == 0


def plain_alignment(texts):
    """Groups and scored links of texts, token by token."""
    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    alphabet = token_alignment.byte_level_alphabet()

    def spans(ids, data_of):
        end, found = 0, []
        for i in ids:
            found.append((i, end, end := end + len(data_of(i))))
        return found, b"".join(map(data_of, ids))

    a_data = lambda i: bytes(alphabet[c] for c in a.id_to_token(i))
    b_data = lambda i: bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    results, corpus = [], Counter()
    for text in texts:
        a_spans, a_text = spans(a.encode(f" {text}", add_special_tokens=False).ids if text else [], a_data)
        b_spans, b_text = spans(b.encode(text) if text else [], b_data)
        if not a_text == b_text == f" {text}".encode():
            a_spans = b_spans = []
        cuts = sorted({e for _, _, e in a_spans} & {e for _, _, e in b_spans})
        sides = [[",".join(str(i) for i, s, e in side if lo <= s and e <= hi) for side in (a_spans, b_spans)] for lo, hi in zip([0, *cuts], cuts)]
        links = [(i, j) for i, s, e in a_spans for j, u, v in b_spans if s < v and u < e]
        corpus.update(links)
        results.append((len(a_spans), len(b_spans), len(cuts), ";".join(map("|".join, sides)), links))
    best = defaultdict(int)
    for (_, j), n in corpus.items():
        best[j] = max(best[j], n)
    return [
        (a, b, cuts, len(links), sum(corpus[x] == best[x[1]] for x in links), sum(corpus[x] for x in links), groups)
        for a, b, cuts, groups, links in results
    ]


@pytest.mark.parametrize("most_frequent", [1, 20, 2**18])
def test_alignment_equals_a_plain_one(spark, most_frequent):
    texts = [t and t[:3000] for t in ODD_TEXTS]
    rows = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "documents").where("length(text) < 900").limit(40)
    texts += [r["text"] for r in rows.select("text").collect()] + ["the same", "the same"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, groups string")
    aligned = token_alignment.align_tokens(docs, batch_chars=2000)
    scored = token_alignment.score_links(aligned, most_frequent)
    assert scored.columns == ["doc_id", "text", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    got = {r["doc_id"]: tuple(r[n] for n in names) for r in scored.collect()}
    assert [got[i] for i in range(len(texts))] == plain_alignment([t or "" for t in texts])


def test_aligning_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.score_links(token_alignment.align_tokens(docs)).count() == 0


def test_alignments_are_handed_on_in_parts():
    class Lengths:
        def align(self, texts):
            return pa.array([len(text) for text in texts])

    batches = [pa.array(["abc", None, "de", "f" * 9, ""]), pa.array([], pa.string()), pa.array(["gh"])]
    parts = [part.to_pylist() for part in token_alignment.aligned_parts(Lengths(), batches, 5)]
    assert parts == [[3, 0, 2], [9], [0], [2]]
