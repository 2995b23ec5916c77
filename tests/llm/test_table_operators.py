"""Operators that compare, mix or pack documents, on small tables made up for the tests."""

import os
import random
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from pyspark.sql import functions as F

from tests.oracle import assert_same
from transitflow.llm import exact_dedup, jaccard_join, mixing, packing, topk, url_filters
from transitflow.llm.components import component_roots
from transitflow.sources.tables import read_table

DOCS = "doc_id long, text string, source string, kept string"


@pytest.fixture(scope="module")
def con(odd):
    import duckdb

    con = duckdb.connect()
    for name in ("documents", "embeddings"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(odd, name)}.parquet')")
    return con


def test_copies_equal_sql(spark, odd, con):
    assert_same(exact_dedup.document_copies(spark, odd), con, exact_dedup.DOCUMENT_COPIES_SQL)


def test_nearest_equal_sql(spark, odd, con):
    assert_same(topk.nearest_embeddings(spark, odd), con, topk.NEAREST_EMBEDDINGS_SQL)


def test_copies_of_odd_rows(spark):
    rows = [(1, "a", "s", "x"), (3, "a", "s", "x"), (3, "a", "t", "x"), (4, None, "s", None), (None, "", None, "x"), (7, "b", "s", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    marked = exact_dedup.mark_copies(docs).collect()
    assert Counter(r["group_size"] for r in marked) == {3: 3, 2: 2, 1: 1}
    assert sorted(r["keep_id"] for r in marked if r["kept"]) == [3, 4, 7]
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and sorted(r["doc_id"] for r in left.collect()) == [3, 4, 7]
    assert exact_dedup.mark_copies(docs.limit(0)).count() == 0


def test_top_k_of_odd_rows(spark):
    nan = float("nan")
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [3.0]), (2, [1.0, 1.0]), (3, None), (4, [nan, 1.0]), (5, [None, 1.0]), (6, []), (None, [1.0])]
    found = topk.top_k(spark.createDataFrame(rows, "vec_id long, vector array<double>"), topk.F.col("vec_id") == 0, k=9)
    # Three vectors are left besides the query, which asks once and never finds itself.
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 3), (0, 2, 2, 3), (0, 3, 6, 0)]
    assert topk.top_k(spark.createDataFrame([], "vec_id long, vector array<double>"), topk.F.lit(True)).count() == 0


def test_search_in_many_shards_and_blocks(spark):
    values = np.random.default_rng(5).integers(-9, 9, (300, 4))
    vectors = spark.createDataFrame([(i, v.astype(float).tolist()) for i, v in enumerate(values)], "vec_id long, vector array<double>")
    found = topk.top_k(vectors, topk.F.col("vec_id") % 3 == 0, k=5, shard_rows=70, query_rows=40, pilot_rows=20).collect()
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found}
    for q in range(0, 300, 3):
        order = sorted((-int(values[i] @ values[q]), i) for i in range(300) if i != q)[:5]
        assert [got[q, n] for n in range(1, 6)] == [(i, -s) for s, i in order]


def test_components(spark):
    edges = [(i, i - 1) for i in range(1, 40)] + [(100, i) for i in range(50, 60)] + [(70, 70)]
    roots = {r["node"]: r["root"] for r in component_roots(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert set(roots) == {*range(40), *range(50, 60), 100}
    assert {roots[i] for i in range(40)} == {0} and {roots[i] for i in (*range(50, 60), 100)} == {50}


def ngrams(text, n=5):
    words = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in (text or "").lower()).split()
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


def expected_links(texts):
    sets = {i: ngrams(t) for i, t in texts.items()}
    sharing = defaultdict(set)
    for i, grams in sets.items():
        for g in grams:
            sharing[g].add(i)
    links = dict.fromkeys(texts, 0)
    for i, grams in sets.items():
        for j in set().union(*(sharing[g] for g in grams)) - {i} if grams else ():
            links[i] += len(grams & sets[j]) >= 0.8 * len(grams | sets[j])
    return links


def test_similarity_join_equals_all_pairs(spark, odd):
    texts = {r["doc_id"]: r["text"] for r in read_table(spark, odd, "documents").select("doc_id", "text").collect()}
    got = {r["doc_id"]: r["links"] for r in jaccard_join.document_similarity(spark, odd).collect()}
    assert got == expected_links(texts)


def test_large_families_are_cut_into_blocks(spark):
    words = [f"w{i}" for i in range(120)]
    rng = random.Random(3)
    family = []
    for i in range(60):
        own = list(words)
        own[rng.randrange(120)] = f"x{i}"
        family.append((i, " ".join(own), "s", "x"))
    docs = spark.createDataFrame([*family, (90, None, None, None), (91, "", "", ""), (92, "ab!", "", ""), (92, "AB", "", "")], DOCS)
    found = jaccard_join.similar_documents(docs, block_docs=7).collect()
    expected = expected_links({i: t for i, t, *_ in family})
    assert {r["doc_id"]: r["links"] for r in found if r["doc_id"] < 60} == expected
    assert {r["class_id"] for r in found if r["doc_id"] < 60} == {0}
    assert [r["links"] for r in found if r["doc_id"] >= 90] == [0, 0, 1, 1]
    assert jaccard_join.drop_similar(docs).count() == 4
    assert jaccard_join.similar_documents(docs.limit(0)).count() == 0


def test_bands_reach_the_recall():
    bands, rows = jaccard_join.choose_bands(0.8, 0.999, 100)
    assert bands * rows <= 100 and 1 - (1 - 0.8**rows) ** bands >= 0.999


def reshared(sizes, weights, total_share, most):
    """Targets by resharing the excess round by round."""
    targets, open_, left = {}, set(sizes), sum(sizes.values()) * total_share
    while open_:
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > most * sizes[s]}
        for s in full or open_:
            targets[s] = most * sizes[s] if full else share[s]
        left -= sum(targets[s] for s in full)
        open_ = open_ - full if full else set()
    return targets


def test_mix_targets_and_copies(spark):
    sizes = {"a": 5, "b": 400, "c": 30, "d": 900, "e": 77}
    rows = [(i, "w " * 5, s, "x") for s, n in sizes.items() for i in range(n // 5)] + [(1, None, None, None)]
    sizes = {s: n // 5 * 5 for s, n in sizes.items()} | {None: 0}
    found = mixing.mixing_counts(spark.createDataFrame(rows, DOCS), (3.0, 1.0, 2.0)).collect()
    wanted = reshared(sizes, dict(zip(sizes, (3, 1, 2, 3, 1, 2))), 1.5, 2)
    assert {r["source"]: round(r["target"], 6) for r in found} == pytest.approx(wanted)
    assert max(r["copies"] for r in found) <= 2
    taken = sum(r["copies"] * r["size"] for r in found)
    assert taken == pytest.approx(1.5 * sum(sizes.values()), rel=0.1)


def test_mix_with_given_weights_repeats_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "x", "k"), (2, "a b", "y", "k"), (3, "a b", "z", "k")], DOCS)
    weights = spark.createDataFrame([("x", 1.0), ("y", 0.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights, total_share=2 / 3)
    assert mixed.columns == docs.columns and [r["doc_id"] for r in mixed.collect()] == [1, 1]
    assert mixing.mix_sources(docs.limit(0), (1.0,)).count() == 0


def test_packing_is_a_round_trip(spark):
    sizes = [0, 1, 512, 513, 8192, 8193, 20_000, *random.Random(1).choices(range(1, 3000), k=200)]
    rows = [(i, "w " * n, "s", "x") for i, n in enumerate(sizes)] + [(500, None, None, None), (1, "w", "s", "x")]
    placed = packing.pack_documents(spark.createDataFrame(rows, DOCS).coalesce(1)).toPandas()
    assert placed.groupby("doc_id")["size"].sum().to_dict() == dict(enumerate(sizes)) | {500: 0, 1: 2}
    for _, pieces in placed.dropna(subset="bin_id").groupby("bin_id"):
        pieces = pieces.sort_values("bin_offset")
        assert (pieces["bin_offset"].to_numpy() == pieces["size"].cumsum().to_numpy() - pieces["size"].to_numpy()).all()
        used, capacity = pieces["size"].sum(), pieces["bin_capacity"].iloc[0]
        assert capacity == min(c for c in packing.CAPACITIES if c >= used)
    bins = placed.dropna(subset="bin_id").drop_duplicates("bin_id")
    assert sum(sizes) > 0.97 * bins["bin_capacity"].sum()


def test_sequences_hold_the_whole_texts(spark):
    # Invented texts with uneven blanks; the long ones are cut between words.
    texts = ["", None, " a  b\n", "  x\t" + "long  text \n" * 9000 + "end ", "é\u2003ü " * 8192, "w" * 300_000, "a b"]
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)], DOCS)
    for block in ({}, {"block_docs": 2}, {"block_chars": 10}):
        placed = packing.pack_documents(docs.coalesce(1), **block).toPandas()
        for i, pieces in placed.sort_values("start").groupby("doc_id"):
            assert "".join(t or "" for t in pieces["text"]) == (texts[i] or "")
        filled = placed.dropna(subset="bin_id")
        assert [len(re.findall(packing.WORD, t)) for t in filled["text"]] == filled["size"].tolist()
        assert filled["bin_id"].is_monotonic_increasing


def least_cost(sizes, capacities, cost):
    """Cheapest way to put all sizes into bins, by trying every grouping."""
    if not sizes:
        return 0
    best = float("inf")
    for others in range(2 ** (len(sizes) - 1)):
        group = [sizes[0]] + [s for i, s in enumerate(sizes[1:]) if others >> i & 1]
        if sum(group) <= max(capacities):
            rest = [s for i, s in enumerate(sizes[1:]) if not others >> i & 1]
            own = cost(min(c for c in capacities if c >= sum(group)))
            best = min(best, own + least_cost(rest, capacities, cost))
    return best


def test_several_lengths_pay_off():
    rng = random.Random(4)
    capacities = (8, 16, 32)
    cost = lambda c: c + c * c / 32
    total = lambda bins: sum(cost(c) for c in dict((p[3], p[5]) for p in bins).values())
    used, spent, least = set(), 0, 0
    for _ in range(60):
        sizes = [rng.randrange(1, 33) for _ in range(6)]
        bins = packing.pack(sizes, capacities, cost)
        used |= {p[5] for p in bins}
        spent, least = spent + total(bins), least + least_cost(sizes, capacities, cost)
        assert total(bins) >= least_cost(sizes, capacities, cost)
    assert used == set(capacities) and spent <= 1.1 * least
    sizes = rng.choices(range(1, 3000), k=500)
    lengths = Counter({p[3]: p[5] for p in packing.pack(sizes)}.values())
    assert len(lengths) >= 3 and sum(sizes) >= 0.95 * sum(c * n for c, n in lengths.items())


def test_near_copies_without_gaps_between_words(spark):
    # Random letters of scripts that put no gap between words, and dashes that are no words; made up for the test.
    rng = random.Random(8)
    chinese = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(500))
    words = " ".join(f"w{i}" for i in range(100))
    texts = [chinese, chinese[:250] + "x" + chinese[251:], words, words.replace(" ", " \u2014 "), chinese[::-1]]
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)], DOCS)
    got = {r["doc_id"]: r["class_id"] for r in jaccard_join.similar_documents(docs).collect()}
    assert got == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4}


def test_captures_meet_the_list_of_their_time(spark):
    entries = spark.createDataFrame(
        [
            ("ads", "bad.example", True, "2024-01-10"), ("ads", "bad.example", False, "2024-02-01"),
            ("ads", "Bad.example ", True, "2024-03-01"), ("ads", "bad.example", True, "2024-03-05"),
            ("spam", "ok.example/buy", True, "2024-01-01"), ("spam", None, True, "2024-01-01"), ("spam", "x", None, None),
        ],
        "list_name string, pattern string, listed boolean, dated string",
    ).withColumn("dated", url_filters.F.to_timestamp("dated"))
    captures = spark.createDataFrame(
        [
            (1, "http://www.bad.example/a?b#c", "2024-01-09", "x"), (2, "http://www.bad.example/a", "2024-01-10", "x"),
            (3, "https://u@BAD.example:80", "2024-02-01", "x"), (4, "https://bad.example", "2025-01-01", "x"),
            (5, "https://ok.example/buy/now", "2024-02-01", "x"), (6, "https://ok.example/buyer", "2024-02-01", "x"),
            (7, None, "2024-02-01", "x"), (8, "https://bad.example", None, None), (9, "", "2024-02-01", "x"),
        ],
        "id long, url string, fetched_at string, blocked string",
    ).withColumn("fetched_at", url_filters.F.to_timestamp("fetched_at"))
    found = {r["id"]: (r["blocked"], r["matched_pattern"]) for r in url_filters.filter_urls(captures, entries).collect()}
    assert {i for i, (blocked, _) in found.items() if blocked} == {2, 4, 5}
    assert found[5][1] == "ok.example/buy"
    assert url_filters.filter_urls(captures.limit(0), entries.limit(0)).count() == 0


def test_pipeline_stages_keep_the_columns(spark, odd):
    docs = read_table(spark, odd, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns and kept.count() > 0.5 * docs.count(), name
        assert stage(spark, docs.limit(0), odd).count() == 0
    assert corpus_pipeline.run(spark, odd).where("size > 0").count() > 500


def test_fractional_scores_rank_neighbours(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.9, 0.0]), (3, [0.5, 0.1]), (4, [0.95, 0.0])]
    found = topk.top_k(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") == 1, k=2)
    assert [(r["rank"], r["vec_id"], r["score"]) for r in found.orderBy("rank").collect()] == [(1, 4, 0.95), (2, 2, 0.9)]
