"""Personal data in text: emails, IP addresses, payment cards, phones, IBANs.

Regular expressions propose spans, checks confirm them (octet range, Luhn,
digit counts, ISO 7064 mod 97), and words just before a span move its score.
Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.llm.common import packed, unpacked
from transitflow.sources.tables import read_table

# Countries by the length of their IBANs.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
IBAN_REST = "|".join(
    rf"(?<=(?:{countries.replace(' ', '|')})[0-9]{{2}})(?:\x20?[A-Z0-9]){{{length - 4}}}+"
    for length, countries in IBAN_LENGTHS.items()
)

# The patterns give up no character once taken, so endless runs of digits or
# letters take linear time and no stack.  What they look back at only skips
# positions within a run that has already failed.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?<![0-9][\x20-]?[0-9])(?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": rf"[A-Z](?<![A-Za-z0-9][A-Z])[A-Z][0-9]{{2}}(?:{IBAN_REST})(?![A-Za-z0-9])",
}
# A character that every match has.  One quick look spares most texts a search.
NEEDED = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": r"\+", "iban": "[0-9]"}
BASE_KINDS = ("email", "ip", "card", "phone")
# Score of a confirmed span, and words that raise or lower it by 0.2.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9}
HINTS = {
    "email": r"(?i)\b(?:e-?mail|contact|write|mailto)\b",
    "ip": r"(?i)\b(?:ip|address|client|host|login)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|payment)\b",
    "phone": r"(?i)\b(?:phone|tel|call|mobile|fax)\b",
    "iban": r"(?i)\b(?:iban|bank|account|transfer)\b",
}
DOUBTS = r"(?i)\b(?:example|sample|test|version|order|isbn|serial)\b"


def totals_within(values: Column, block: int = 512) -> Column:
    """Running totals of each block of an array, each starting from 0."""
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(values) - 1) / block).cast("int")),
        lambda i: F.slice(values, i * block + 1, F.lit(block)),
    )
    return F.transform(blocks, _running)


def totals_before(blocks: Column) -> Column:
    """Sum of all elements before each element, from ``totals_within``.  Two
    levels keep arrays of any length at little more than linear time."""
    shifted = F.zip_with(
        blocks,
        _running(F.transform(blocks, lambda b: F.element_at(b, -1))),
        lambda b, offset: F.transform(F.slice(b, F.lit(1), F.size(b) - 1), lambda x: x + offset),
    )
    return F.flatten(F.filter(shifted, lambda b: b.isNotNull()))  # the grand total has no block


def _running(values: Column) -> Column:
    return F.aggregate(
        values, F.array(F.lit(0)), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x))
    )


def passes_mod_97(iban: Column) -> Column:
    """ISO 7064 check of an IBAN without spaces: the first four characters move
    to the end, letters count from 10, and the remainder by 97 is 1."""
    moved = F.concat(F.substring(iban, 5, 40), F.substring(iban, 1, 4))
    digit = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    return (
        F.aggregate(
            F.split(moved, ""),
            F.lit(0),
            lambda rest, c: F.when(c == "", rest).otherwise(
                (rest * F.when(digit(c) > 9, 100).otherwise(10) + digit(c)) % 97
            ),
        )
        == 1
    )


def _confirmed(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        part = lambda p: F.length(F.ltrim(p, F.lit("0"))) <= F.when(F.ltrim(p, F.lit("0")) <= "255", 3).otherwise(2)
        return F.forall(F.split(match, r"\."), part)
    if kind == "card":
        return F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return passes_mod_97(F.replace(match, F.lit(" "), F.lit("")))
    return F.lit(True)


def find_personal_data(docs: DataFrame, text_col: str = "text", context: int = 40) -> DataFrame:
    """Add ``findings`` to ``docs``: kind, start, end (code points, end not
    included) and score of each span, by start and then kind.

    Matches of one kind never overlap; a match that fails its check is dropped.
    The context is the text since the kind's previous match, at most
    ``context`` characters.  Null and empty texts have no findings.  An input
    column named ``findings`` is replaced.
    """
    text = F.coalesce(F.col(f"row.`{text_col}`"), F.lit(""))
    gap = lambda piece: F.struct(F.length(piece).alias("size"), F.right(piece, F.lit(context)).alias("near"))
    # Up to a match lie the earlier gaps and matches, and the gap before it.
    length = lambda match, gap: F.coalesce(F.length(match), F.lit(0)) + gap["size"]
    steps = {
        "m": lambda k: F.regexp_extract_all(text, F.lit(PATTERNS[k]), F.lit(0)),
        "g": lambda k: F.transform(F.split(text, PATTERNS[k], -1), gap),
        "l": lambda k: F.zip_with(f"m_{k}", f"g_{k}", length),
        "t": lambda k: totals_within(F.col(f"l_{k}")),
        "s": lambda k: totals_before(F.col(f"t_{k}")),
    }
    placed = docs.select(packed(docs).alias("row"))
    for name, value in steps.items():
        found = lambda k: text.rlike(NEEDED[k]) if name == "m" else F.size(f"m_{k}") > 0
        placed = placed.select("*", *[F.when(found(k), value(k)).alias(f"{name}_{k}") for k in PATTERNS])

    def spans(k: str) -> Column:
        rows = F.arrays_zip(F.col(f"m_{k}").alias("m"), F.col(f"g_{k}").alias("g"), F.col(f"s_{k}").alias("s"))
        found = F.filter(rows, lambda r: r["m"].isNotNull() & _confirmed(k, r["m"]))
        return F.when(
            F.size(f"m_{k}") > 0,
            F.transform(
                found,
                lambda r: F.struct(
                    (r["s"] + r["g"]["size"]).cast("int").alias("start"),
                    F.lit(list(PATTERNS).index(k)).alias("place"),
                    (r["s"] + r["g"]["size"] + F.length(r["m"])).cast("int").alias("end"),
                    F.lit(k).alias("kind"),
                    F.round(
                        F.lit(SCORES[k])
                        + F.when(r["g"]["near"].rlike(HINTS[k]), 0.1).otherwise(0.0)
                        - F.when(r["g"]["near"].rlike(DOUBTS), 0.3).otherwise(0.0),
                        2,
                    ).alias("score"),
                ),
            ),
        ).otherwise(F.array().cast("array<struct<start:int,place:int,end:int,kind:string,score:double>>"))

    ordered = F.array_sort(F.concat(*[spans(k) for k in PATTERNS]))
    findings = F.transform(ordered, lambda s: F.struct(s["kind"], s["start"], s["end"], s["score"]))
    return unpacked(placed, docs.columns, {"findings": findings})


def span_list(findings: Column) -> Column:
    """``kind:start:end`` of each finding, joined by commas."""
    return F.array_join(F.transform(findings, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, positions and a digest of the
    positions of the four base kinds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", "findings")
    base = F.filter("findings", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda k: F.size(F.filter("findings", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("findings")).alias("spans"),
        F.array_max(F.transform("findings", lambda s: s["score"])).alias("top_score"),
    )
