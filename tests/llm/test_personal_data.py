"""Personal data spans against a plain search with the ``re`` module. All contacts and numbers are made up."""

import hashlib
import re

from pyspark.sql import Row

from feedlens.llm import personal_data, queries
from feedlens.sources.tables import read_table

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def passes(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(p) <= 255 for p in match.split(".")),
        "card": lambda: 13 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 9 <= len(digits) <= 15,
    }[kind]()


def plain_spans(text):
    return [f"{k}:{m.start()}:{m.end()}" for k, p in PLAIN.items() for m in re.finditer(p, text or "") if passes(k, m.group())]


ODD_TEXTS = [
    None,
    "",
    "a@b.com_x@y.org a@@b.c x@y z@-.-.- é@ü.de ö.ä@b-c.d.e.",
    "é😀 4111 1111 1111 1111 5500-0000-0000-0004 1 2 3 41111111111111112",
    "0000000000000 1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.004 1.0000000256.1.1 99999999999999999999.1.1.1",
    "+1 (988) 555-2485. +44--20 +123 +1234567890123456 +49 (0) 30.12-34 5",
    "7" * 60_000 + " " + "a" * 60_000 + " " + "1-" * 40_000,
    "4242424242424242" * 3 + " 4242 4242 4242 4242  4242 4242 4242 4242",
]


def test_base_spans_equal_a_plain_search(spark, sf01):
    docs = spark.createDataFrame([Row(doc_id=i, text=t, spans="mine") for i, t in enumerate(ODD_TEXTS)])
    docs = docs.select("doc_id", "text").unionByName(read_table(spark, sf01, "documents").selectExpr("doc_id + 1000 as doc_id", "text"))
    texts = dict(docs.collect())
    found = {r.doc_id: r.spans for r in personal_data.find(docs).collect()}
    assert found.keys() == texts.keys()
    for doc, text in texts.items():
        got = [f"{s.kind}:{s.start}:{s.end}" for s in found[doc] if s.kind in PLAIN]
        assert got == plain_spans(text), text and text[:200]
        assert all(text[s.start : s.end] == s.text for s in found[doc])
    assert sum(map(len, found.values())) > 20


def test_checksums_and_context_decide_on_further_kinds(spark):
    texts = ["IBAN DE89 3704 0044 0532 0130 00 AND", "GB82WEST12345698765432", "DE88370400440532013000", "SSN 123-45-6789", "part 123-45-6789"]
    found = personal_data.find(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [[(s.kind, s.text) for s in r.spans] for r in found] == [
        [("iban", "DE89 3704 0044 0532 0130 00")],
        [("iban", "GB82WEST12345698765432")],
        [],
        [("ssn", "123-45-6789")],
        [],
    ]


def test_redaction_keeps_the_rest(spark):
    docs = spark.createDataFrame([(1, "mail bo@x.org or +1 (988) 555-2485!"), (2, None), (3, "")], "doc_id int, text string")
    assert dict(personal_data.redact(docs).collect()) == {1: "mail <email> or <phone>!", 2: None, 3: ""}


def test_query_digests_the_base_spans(spark, sf001):
    texts = dict(read_table(spark, sf001, "documents").select("doc_id", "text").collect())
    rows = queries.personal_data_spans(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = plain_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert r.n_email == sum(s.startswith("email") for s in spans)
