"""Spans against the plain patterns in Python. All addresses and numbers are made up for the tests."""

import os
import re

from pyspark.sql import functions as F

from netscope.llm import personal_data, tables

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in value.split(".")),
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def plain(text):
    found = [(m.start(), i, m.end(), kind) for i, (kind, p) in enumerate(PLAIN.items())
             for m in re.finditer(p, text or "") if valid(kind, m[0])]
    return [f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found)]


ODD = [None, "", "a@b.co a@b.co_c@d.ef x@y a@b..c .@-.-", "1.2.3.4.5.6.7.8 999.1.2.3.4.5.6.7 256.1.1.1 0255.1.1.01",
       "4111 1111 1111 1111 4111-1111-1111-1111-1 41111111111111114111  4111 1111 1111 1111", "🎉 é +1 (234) 555-0199. +12 3 +",
       "4539578763621486,4539578763621486 x", "0" * 30000, "a" * 30000 + "@", "1.2.3.4 " * 300, "+1.2.3.4-5678 90123", "12 -4111111111111111"]


def test_base_spans_of_odd_texts(spark, documents):
    rows = personal_data.personal_spans(spark, documents(ODD).withColumn("base", F.lit("clash")))
    got = {r.id: r.s for r in rows.select("id", personal_data.listed("base").alias("s")).collect()}
    assert got == {i: ",".join(plain(t)) for i, t in enumerate(ODD)}


def test_base_spans_of_documents(spark):
    docs = tables.read(spark, f"{os.environ['TEST_DATA_DIR']}/odd", "documents")
    rows = personal_data.personal_spans(spark, docs).select("id", personal_data.listed("base").alias("s")).collect()
    assert {r.id: r.s for r in rows} == {r.doc_id: ",".join(plain(r.text)) for r in docs.collect()}
    assert personal_data.personal_spans(spark, docs.limit(0)).count() == 0


def test_words_that_always_stand_with_an_address_are_marked(spark, documents):
    # Made-up people: one nickname stands with one address only, the common words with all.
    letters = "abcdefghijklmnopqrst"
    other = [f"the weather was fine on day {a * 3}{b * 3}" for a in letters for b in letters]
    mail = ["Zorbo wrote from zz@example.com today", "ask zorbo, zz@example.com, about the weather",
            "the letter came from ZORBO zz@example.com", "zz@example.com (zorbo) was here", "today someone saw zorbo there"]
    copies = ["only copies say blimp beside qq@example.com"] * 6
    rows = personal_data.personal_spans(spark, documents(other + mail + copies)).collect()
    marked = {r.id: [x.value for x in r.spans if x.kind == "term"] for r in rows if len(r.spans) > len(r.base)}
    assert marked == {400: ["Zorbo"], 401: ["zorbo"], 402: ["ZORBO"], 403: ["zorbo"], 404: ["zorbo"]}
    clean = {r.doc_id: r.text for r in personal_data.sanitised(spark, documents(other + mail + copies)).collect()}
    assert clean[401] == "ask [term], [email], about the weather" and clean[0] == other[0]
    assert clean[405] == "only copies say blimp beside [email]"


def test_copies_weigh_as_one_text(spark, documents):
    # Made-up people: three texts with a nickname, ten copies of each.
    other = [f"the weather was fine on day {i}" for i in range(400)]
    mail = [f"{w} zorbo zz@example.com" for w in ("ask", "tell", "call")] * 10
    rows = personal_data.personal_spans(spark, documents(other + mail)).filter("id >= 400").collect()
    assert len(rows) == 30 and all("zorbo" in [x.value for x in r.spans] for r in rows)


def test_words_beside_an_address_seen_once_or_twice_are_marked(spark, documents):
    # Made-up people: one nickname stands in two texts, the other in a single one.
    other = [f"the weather was fine on day {i}" for i in range(4000)]
    mail = ["the weather zorbo zz@example.com", "zorbo zz@example.com was fine", "the day was fine blimp qq@example.com"]
    rows = personal_data.personal_spans(spark, documents(other + mail)).filter("size(spans) > 0").collect()
    assert {r.id: [x.value for x in r.spans if x.kind == "term"] for r in rows} == {
        4000: ["zorbo"], 4001: ["zorbo"], 4002: ["blimp"]}
