"""Rearranged documents, against a plain Python version that matches all units."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from stratum.llm.fill_in_middle import UnitCounter, chunk_ends, fill_in_middle, middle_report, restored

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_version(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or c % 100 >= 50:
        return n, "plain", None, None, text
    low, high = sorted((a % (n + 1), b % (n + 1)))
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, low), (low, high), (high, n)))
    if d % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def odd_texts():
    rng = random.Random(3)
    bits = ["a", "wörd", "😀", " ", "  ", "\n", "\t", "\x0b", "\x0c", "\r", "\x1c", " ", " ", "<", "<P", "S>", "x" * 50]
    passage = " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(2000))
    yield from (None, "", " ", "\n\n", "a", " a ", "has <M> inside", "w" * 40_000, " " * 40_000, passage * 200)
    for _ in range(300):
        yield "".join(rng.choices(bits, k=rng.randint(0, 60)))
        at = rng.randint(0, 5000)
        yield "".join(rng.choices(bits, k=5)) + passage[at : at + rng.randint(0, 9000)]


def test_report_equals_a_plain_version(spark):
    texts = list(odd_texts())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    rows = {r.doc_id: tuple(r)[1:] for r in middle_report(docs).collect()}
    for i, text in enumerate(texts):
        *told, output = plain_version(i, text)
        assert rows[i] == (*told, sha(output), sha(text or "")), i
    assert {r[1] for r in rows.values()} == {"plain", "psm", "spm"}


def test_shared_passages_are_counted_once():
    rng = random.Random(5)
    passage = bytes(rng.choices(b"abcdefg hij\n", k=50_000))
    counter = UnitCounter()
    for lead in (b"", b"x", b"other words "):
        assert counter.units(lead + passage)[0] == len(UNIT.findall((lead + passage).decode()))
    # Each lead changes the first chunk only.
    assert len(counter.words) <= len(chunk_ends(passage)) + 2
    small = UnitCounter(remembered_bytes=3000)
    assert small.units(passage) == counter.units(passage) and small.size <= 3000


def test_other_columns_and_repeated_rows_stay(spark):
    docs = spark.createDataFrame([(1, "one two", "x"), (1, "one two", "x"), (None, "three", "y")], "doc_id int, text string, Form string")
    made = fill_in_middle(docs, percent=100)
    assert made.columns == ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "output"]
    assert made.where(restored(F.col("output"), F.col("form")) == F.col("text")).count() == 3
    assert made.where("form = 'plain'").count() == 0 and fill_in_middle(docs.limit(0)).count() == 0
