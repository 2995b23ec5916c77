"""Operators that judge single texts, on small tables made up for the tests."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from transitflow.llm import language_id, personal_data, secrets, toxicity
from transitflow.llm.common import held_out
from transitflow.sources.tables import read_table

DOCS = "doc_id long, text string, findings string"


def spans(df, column="findings"):
    return {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r[column]] for r in df.collect()}


def test_personal_data_spans_and_odd_rows(spark):
    # Invented addresses and numbers; 4111... and the IBAN are the usual dummies that pass their checks.
    card, iban = "4111 1111 1111 1111", "GB82 WEST 1234 5698 7654 32"
    rows = [
        (1, f"é mail a.b@c.example.org_x@d.org card {card} ip 10.0.0.256 1.2.3.4.5.6.7.8", "x"),
        (2, None, None),
        (3, "", "x"),
        (4, "1" * 200_000 + f" account {iban} +1 (555) 010-9999", "x"),
        (4, f"{card[:-1]}2", "x"),
        (None, "a@b.co " * 2000, "x"),
    ]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, DOCS))
    assert found.columns == ["doc_id", "text", "findings"]
    got = [(r["doc_id"], [(s["kind"], r["text"][s["start"] : s["end"]]) for s in r["findings"]]) for r in found.collect()]
    assert got[0][1] == [
        ("email", "a.b@c.example.org"), ("email", "_x@d.org"), ("card", card), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
    ]
    assert got[1][1] == got[2][1] == got[4][1] == []
    assert got[3][1] == [("iban", iban), ("phone", "+1 (555) 010-9999")]
    assert got[5][1] == [("email", "a@b.co")] * 2000
    assert personal_data.find_personal_data(spark.createDataFrame([], DOCS)).count() == 0


def test_context_moves_the_score(spark):
    rows = [(1, "card 4111111111111111", ""), (2, "4111111111111111", ""), (3, "order 4111111111111111", "")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, DOCS)).orderBy("doc_id").collect()
    scores = [r["findings"][0]["score"] for r in found]
    assert scores[0] > scores[1] > scores[2]


def test_secrets_spans_and_odd_rows(spark):
    # Random strings made up for the test; none of them opens anything.
    key, random = "AKIA" + "Z7Q2M4X8" * 2, "q9Zx7LmP2vT8wKr4Yb6Nc3Hd"
    digest = hashlib.sha256(b"x").hexdigest()
    rows = [
        (1, f'é Password = "hunter22" {key} {random}', "x"),
        (2, None, None),
        (3, "", "x"),
        (4, f"token: abc {digest} thisisjustonelongidentifier some-long-page-name-of-words-12", "x"),
        (5, "ab" * 100_000, "x"),
    ]
    got = spans(secrets.scan_secrets(spark.createDataFrame(rows, DOCS)))
    text = rows[0][1]
    assert [(k, text[a:b]) for k, a, b in got[1]] == [
        ("assign", 'Password = "hunter22'), ("access", key), ("random", random),
    ]
    assert got[2] == got[3] == []
    assert [k for k, _, _ in got[4]] == ["hex"]
    assert ("hex", 0, 200_000) in got[5]
    assert secrets.scan_secrets(spark.createDataFrame([], DOCS)).count() == 0


def test_longest_matches_follow_the_sample():
    parser = language_id.build_parser({"a": "banana", "b": "cocoa"})
    # "banana" is one phrase of its own sample; each letter unknown to a sample starts a new one.
    assert language_id.phrase_counts(["banana", "xx"], parser).tolist() == [[1, 4], [3, 3]]


def test_every_letter_counts():
    # Two made-up languages that share 2,000 letters and differ in their order alone.
    letters = [chr(0x4E00 + i) for i in range(2000)]
    samples = {"up": "".join(letters), "down": "".join(reversed(letters))}
    parser = language_id.build_parser(samples)
    texts = [samples[lang][at : at + 30] for at in range(0, 1900, 100) for lang in samples]
    assert language_id.identify(texts, parser)[0] == ["up", "down"] * 19
    assert language_id.phrase_counts(texts, parser).min(axis=1).tolist() == [1] * 38


def naive_phrases(text, sample):
    """Cross-parsing by search: cut wherever the phrase stops occurring."""
    count, start = 1, 0
    for i in range(1, len(text) + 1):
        if text[start:i] not in sample:
            count, start = count + 1, i - 1
            if text[start:i] not in sample:
                start = i
    return count


def test_phrases_equal_a_plain_search():
    sample = "the cat sat on the mat and the rat ran to the hat"
    parser = language_id.build_parser({"en": sample})
    for text in ("the rat sat", "that cat and the hat", "ran on to the mat and on"):
        assert language_id.phrase_counts([text], parser)[0, 0] == naive_phrases(text, sample)


def test_languages_of_odd_rows(spark):
    columns = "doc_id long, text string, lang string, lang_pred string"
    known = [(1, "the house and the garden " * 20, "en", "x"), (2, "das haus und der garten " * 20, "de", "x")]
    rows = [(3, "the garden", None, "x"), (4, "der garten", None, None), (5, None, None, None), (6, "12 !", "", ""), (7, "", "", "")]
    found = language_id.identify_languages(spark.createDataFrame(rows, columns), spark.createDataFrame(known, columns))
    got = {r["doc_id"]: (r["lang_pred"], r["lang_score"]) for r in found.collect()}
    assert [got[i][0] for i in range(3, 8)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= score <= 1 for _, score in got.values())
    nothing = language_id.identify_languages(spark.createDataFrame(rows, columns), spark.createDataFrame([], columns))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_held_out_languages(spark, sf001):
    truth = read_table(spark, sf001, "documents").select("doc_id", "lang")
    found = language_id.document_languages(spark, sf001).where("held_out").join(truth, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count() > 100


def one_edit(word, term):
    """Whether one changed, added or missing letter or one swap of neighbours turns ``word`` into ``term``."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    cuts = [(word[:i], word[i:]) for i in range(1, len(word) + 1)]
    near = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    near |= {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    return word == term or term in near | {a + c + b[1:] for a, b in cuts if b for c in letters}


def test_spotter_equals_a_plain_edit_check():
    # A mild insult and its misspellings, made up for the test.
    spotter = toxicity.build_spotter(("idiot", "scum"), ("grr",), ("idiom",))
    words = "idiot idiots idot idyot idioot iidiot diot ydiot idio idiom idit scum scam scums scvm sucm smuc idoit iidot idiots1 grr grrowl gr xidiot i".split()
    hits = toxicity.find_hits([" ".join(words), "", "IDIOT", "a" * 5000 + "idiot idiot"], spotter, stretch=16)
    got = {words_of[a:b] for k, a, b in hits if k == 0 for words_of in [" ".join(words)]}
    wanted = {w for w in words if one_edit(w, "idiot") and w != "idiom" or one_edit(w, "scum") or w.startswith("grr")}
    assert got == wanted
    assert [h for h in hits if h[0] > 0] == [(2, 0, 5), (3, 5006, 5011)]


def test_long_words_count_wherever_they_stand():
    # An abusive stem in an endless word, made up for the test.
    spotter = toxicity.build_spotter(("idiot",), ("grr",))
    word = "grr" + "a" * 3000
    for before in range(0, 40):
        assert toxicity.find_hits(["b" * before, word, "idiot"], spotter, stretch=16) == [(1, 0, 3003), (2, 0, 5)]


def test_quotation_counts_less_than_abuse():
    spotter = toxicity.build_spotter()
    texts = ["you idiot", "an idiot", "he wrote the word 'idiot' there"]
    scores = [toxicity.context_score(t, t.index("idiot"), t.index("idiot") + 5, spotter) for t in texts]
    assert scores[0] > scores[1] > scores[2]


def test_quoted_insult_scores_below_a_plain_one(spark):
    # Insults made up for the test; every second document only quotes one.
    texts = ["an idiot was here", "he wrote the word 'idiot' there"]
    docs = spark.createDataFrame([(i, f"{texts[i % 2]} {i}") for i in range(42)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(40)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, known).collect()}
        assert got[40]["toxic_score"] > got[41]["toxic_score"]
        assert (got[40]["toxic"], got[41]["toxic"]) == (1, 0)


def test_ordinary_words_near_a_term_are_learnt(spark):
    # Insults and misspellings made up for the test.
    clean, abuse = "with regard to the crown, lasers and moons", "what a moronn, an idiot"
    texts = [abuse if i % 4 == 0 else clean for i in range(40)] + [f"{clean} " * 20, "what a moronn", "what a day"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(40)], "doc_id long, toxic int")
    got = {r["doc_id"]: r["toxic_score"] for r in toxicity.score_toxicity(docs, labels).collect()}
    assert got[40] == got[42] < got[41]


def test_toxicity_of_odd_rows(spark):
    columns = "doc_id long, text string, toxic string"
    # Abuse made up for the test.
    rows = [(1, "you stupid moron", "x"), (2, "a fine day", None), (3, None, None), (4, "", ""), (1, "you stupid moron", "x")]
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (3, None)], "doc_id long, toxic int")
    docs = spark.createDataFrame(rows, columns)
    found = toxicity.score_toxicity(docs, labels)
    assert {r["doc_id"]: r["toxic"] for r in found.collect()} == {1: 1, 2: 0, 3: 0, 4: 0}
    assert found.count() == 5
    unlabelled = toxicity.score_toxicity(docs, labels.limit(0)).where("toxic = 1")
    assert unlabelled.count() == 2
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 3


def test_held_out_toxicity(spark, sf01):
    labels = read_table(spark, sf01, "labels").where("toxic IS NOT NULL")
    found = toxicity.document_toxicity(spark, sf01).where("held_out").join(labels, "doc_id")
    counts = {(r["toxic"], r["predicted"]): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    assert counts.get((1, 1), 0) >= 0.75 * (counts.get((1, 1), 0) + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) <= 0.02 * counts[(0, 0)]


@pytest.fixture(scope="module")
def sf01():
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_held_out_is_a_fixed_quarter(spark):
    share = spark.range(4000).where(held_out(F.col("id"))).count() / 4000
    assert 0.2 < share < 0.3


def test_words_are_split_at_ascii_blanks(spark):
    from transitflow.llm.common import word_count

    texts = ["", None, " a\tb\x0bc d ", "x" * 10]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(word_count(F.col("t"))).collect()
    assert [r[0] for r in got] == [len(re.findall("[^\x20\x09-\x0d]+", t or "")) for t in texts]
