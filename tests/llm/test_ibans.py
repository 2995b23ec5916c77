"""Order of overlapping findings, and IBANs beside other text; the numbers are the usual published examples."""

from transitflow.llm import personal_data


def test_ibans_end_where_their_country_says(spark):
    british, german, norwegian = "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "NO93 8601 1117 947"
    texts = [
        f"{british} Please pay", f"{british} BIC ABC", f"{german} 100 EUR", f"{norwegian} {german} A", f"{british}7", f"{german[:-1]} 1"
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(docs).orderBy("doc_id").collect()
    got = [[r["text"][s["start"] : s["end"]] for s in r["findings"] if s["kind"] == "iban"] for r in found]
    assert got == [[british], [british], [german], [norwegian, german], [], []]


def test_findings_with_one_start_follow_the_kinds(spark):
    docs = spark.createDataFrame([("from 10.0.0.1@host.example.org",)], "text string")
    found = personal_data.find_personal_data(docs).first()["findings"]
    assert [(s["kind"], s["start"], s["end"]) for s in found] == [("email", 5, 30), ("ip", 5, 13)]
