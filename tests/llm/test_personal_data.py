"""Personal data, against a plain Python scan. All numbers, names and addresses here are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from stratum.llm.personal_data import BASE_FINDERS, find_personal_data, personal_report

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def confirmed(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text):
    found = [
        (m.start(), nth, m.end(), kind)
        for nth, (kind, pattern) in enumerate(PATTERNS.items())
        for m in re.finditer(pattern, text or "")
        if confirmed(kind, m[0])
    ]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


def card_number(rng):
    digits = "".join(rng.choice("0123456789") for _ in range(15))
    return next(digits + c for c in "0123456789" if luhn(digits + c))


def odd_texts(count):
    rng = random.Random(7)
    bits = ["a", "B9", "_", "%", "+", "-", ".", "@", "@x.io", " ", "\n", "é", "😀", "(", ")", "1", "27", "255", "256", "004", "10.0.0.1", "+49 30 1234567", "4-", "+1"]
    for _ in range(count):
        yield "".join(card_number(rng) if rng.random() < 0.05 else rng.choice(bits) for _ in range(rng.randint(0, 40)))


def test_base_spans_equal_a_plain_scan(spark):
    texts = [None, "", *odd_texts(3000), "1.2.3.4 " * 700, "a@b.cc@d.ee"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    rows = {r.doc_id: r for r in personal_report(docs).collect()}
    assert len(rows) == len(texts)
    seen = set()
    for i, text in enumerate(texts):
        spans = plain_spans(text)
        kinds = [s.split(":")[0] for s in spans]
        assert [rows[i][f"n_{k}"] for k in PATTERNS] == [kinds.count(k) for k in PATTERNS], text
        assert rows[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), text
        assert set(spans) <= set(filter(None, rows[i].spans.split(","))), text
        seen |= set(kinds)
    assert seen == set(PATTERNS)


def test_checks_and_nearby_words_decide_on_the_other_kinds(spark):
    texts = {
        "IBAN DE89 3704 0044 0532 0130 00.": ["account"],
        "IBAN DE88 3704 0044 0532 0130 00.": [],
        "GB82WEST12345698765432": ["account"],
        "Part 123-45-6789 is in stock": [],
        "Her SSN: 123-45-6789": ["identity"],
        "123-45-6789 (social security)": ["identity"],
        "Call (212) 555-0143 now": ["local_phone"],
        "Order 212-555-0143 now": [],
        "Phone +1 (212) 555-0143": ["phone"],
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = find_personal_data(docs).select("text", F.transform("personal", lambda s: s["kind"]).alias("kinds")).collect()
    assert {r.text: r.kinds for r in rows} == texts


def test_long_texts_take_linear_time_and_other_columns_stay(spark):
    texts = ["a" * 200_000, "1" * 200_000, "1." * 100_000, "+1" + "-" * 200_000, "x@" * 100_000, "x@y" + ".z" * 100_000, "AB12" * 100_000]
    docs = spark.createDataFrame([(t, n, "kept") for n, t in enumerate(texts)], "text string, Personal int, spans string")
    found = find_personal_data(docs, BASE_FINDERS)
    assert found.columns == ["text", "Personal", "spans"] or found.columns == ["text", "personal", "spans"]
    rows = found.select("spans", F.length("text").alias("n"), F.col("personal").alias("p")).collect()
    assert {r.spans for r in rows} == {"kept"} and sum(len(r.p) for r in rows) == 25_000 + 1
    assert find_personal_data(docs.limit(0)).count() == 0
