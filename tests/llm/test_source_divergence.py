"""Term shares of sources, against reference SQL on given documents and on rows made up for the test."""

import os

import duckdb
import pytest

from tests.oracle import assert_same
from transitflow.llm import source_divergence as sd


def test_divergence_equals_sql(spark, odd):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{os.path.join(odd, 'documents.parquet')}')")
    assert assert_same(sd.source_divergence(spark, odd), con, sd.SOURCE_DIVERGENCE_SQL, rel=0, abs_tol=0) > 1000


@pytest.mark.parametrize("least_docs", [3, 99])
def test_divergence_of_odd_rows(spark, least_docs):
    words = "the cat sat on a mat Été été x1y THE".split()
    rows = [(i, " ".join(words[i % 3 : i % 7 + 2] * (i % 4)), "en" if i % 5 else None, f"s{i % 6}") for i in range(60)]
    rows += [(1, "the cat", "en", "s1")] * 4 + [(90, None, "fr", None), (91, "", "fr", "s1"), (92, "long " * 30_000, "en", "s2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    con = duckdb.connect()
    documents = docs.toPandas()
    con.register("documents", documents)
    sql = sd.SOURCE_DIVERGENCE_SQL.replace(">= 3", f">= {least_docs}")
    assert_same(sd.compare_sources(docs, least_docs=least_docs), con, sql, rel=0, abs_tol=0)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string, rank string")
    assert sd.compare_sources(docs).count() == 0


def test_shares_of_huge_counts_are_exact(spark):
    n, total, terms = 10**15 + 7, 3 * 10**15 + 1, 10**9 + 9
    row = spark.range(1).select(sd.F.lit(n).alias("n"), sd.F.lit(total).alias("total"), sd.F.lit(terms).alias("terms"))
    assert row.select(sd.share("n", "total", "terms")).first()[0] == 1 + 10**9 * (n + 1) // (total + terms)


def test_counts_are_handed_on_in_parts():
    import pyarrow as pa

    texts = ["b a\u00e9 A\u00e9! B", "b c", "", "c " * 50]
    rows = pa.RecordBatch.from_arrays([pa.array(["en"] * 4), pa.array(["s", "t", "s", "s"]), pa.array(texts)], ["lang", "source", "text"])
    totals = {}
    for part in sd.count_terms(iter([rows]), most_terms=1, part_bytes=7):
        for r in part.to_pylist():
            n, docs = totals.get((r["source"], r["term"]), (0, 0))
            totals[r["source"], r["term"]] = (n + r["n"], docs + r["docs"])
    assert totals == {("s", "b"): (2, 1), ("s", "a\u00e9"): (2, 1), ("t", "b"): (1, 1), ("t", "c"): (1, 1), ("s", "c"): (50, 1)}
