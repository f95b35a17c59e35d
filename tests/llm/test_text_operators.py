"""Operators on texts, compared with plain Python and with the tokenizers' own library."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.llm import bpe, jaccard_join, key_filter, line_dedup, mixing, quality_classifier, repetition_rules, secret_scan, token_counts
from stratum.llm.jobs import tokenizer_path
from stratum.sources.tables import session_conf

SPACE = " \t\n\x0b\x0c\r"
#: Columns that carry the names of the operators' own ones.
SCHEMA = "doc_id bigint, text string, source string, line string, n_lines string, row string, owner string"


def invented_texts() -> list[str | None]:
    """Texts made up for these tests: odd white space, copies, long words, repeated lines."""
    r = random.Random(5)
    words = ["alpha", "beta", "Gamma", "delta", "épsilon", "zeta's", "42", "漢字", "😀", "###"]
    line = lambda n: " ".join(r.choice(words) for _ in range(n))
    shared = line(12)
    base = [line(r.choice([1, 3, 9, 40])) for _ in range(40)]
    near = line(300)
    return [None, "", " ", "\n\n", "a", "x" * 5000, "ab " * 4000, "<|endoftext|> a", *base, *base[:8], *[b + "\n" + shared for b in base[:9]],
            "  " + shared.upper() + "\t", near, near + " omega", near.replace("alpha", "alfa", 3), shared + "\n" + shared]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else f"s{min(i % 5, 2)}", "x", "x", "x", "x") for i, t in enumerate(invented_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_bpe_equals_library(docs, empty):
    from tokenizers import Tokenizer

    path = tokenizer_path()
    library = Tokenizer.from_file(path)
    encoded = bpe.encode(docs, path)
    assert encoded.columns == [*docs.columns, "ids"]
    for row in bpe.decode(encoded, path, into="back").collect():
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == (row.text or "")
    counts = by_id(token_counts.count_tokens(docs, path))
    assert all(r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids) for r in counts.values())
    assert bpe.round_trip(empty, path).count() == token_counts.token_report(empty, path).count() == 0


def test_many_words_at_once_equal_one_by_one():
    r = random.Random(8)
    tokenizer = bpe.ByteBpe(tokenizer_path())
    words = ["".join(r.choice("aehintr sé漢'0") for _ in range(r.randrange(1, 20))).encode() for _ in range(3000)]
    for size in (2, 8, 64):
        fitting = [w for w in words if len(w) <= size]
        assert [np.frombuffer(x, np.int32).tolist() for x in tokenizer.short_words(fitting, size)] == [tokenizer.word(w) for w in fitting]


def test_safe_boundaries_keep_the_text():
    text = "one two  three\n four" * 50
    assert "".join(token_counts.parts(text, 20)) == text and len(list(token_counts.parts(text, 20))) > 10
    assert list(token_counts.parts("", 20)) == [""] and list(token_counts.parts("x" * 99, 20)) == ["x" * 99]


def test_line_dedup_keeps_the_first(docs, empty):
    key = lambda line: line.strip(SPACE).encode().lower().decode()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    holders: dict[str, list[int]] = {}
    for i in sorted(texts):
        for k in {key(line) for line in texts[i].split("\n")}:
            if len(k) >= 10:
                holders.setdefault(k, []).append(i)
    got = by_id(line_dedup.dedup_lines(docs))
    for i, text in texts.items():
        lines = text.split("\n")
        kept = [line for line in lines if holders.get(key(line), [i])[0] == i]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert sum(r.n_dropped for r in got.values()) > 10
    assert line_dedup.dedup_lines(empty).count() == 0


def test_a_full_filter_changes_nothing(docs):
    assert by_id(line_dedup.dedup_lines(docs, max_bits=64 * 64)) == by_id(line_dedup.dedup_lines(docs))


def brute_groups(texts: dict[int, str], words: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        w = re.findall("[^ \t-\r]+", text.encode().lower().decode())
        sets[i] = {tuple(w[j : j + words]) for j in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_similar_groups_equal_brute_force(spark, docs, empty, words, percent):
    r = random.Random(words)
    base = [f"w{i}" for i in range(80)]
    # Many near copies of one text, with edits of their own, so that some are linked and some not.
    copies = {1000 + i: " ".join(r.choice(["new", f"e{i}", ""]) if r.random() < i % 9 / 90 else w for w in base) for i in range(120)}
    texts = {x.doc_id: x.text or "" for x in docs.collect()} | copies
    rows = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = {i: (n, c) for i, n, c in jaccard_join.similar_groups(rows, words=words, percent=percent).collect()}
    assert got == brute_groups(texts, words, percent)
    assert jaccard_join.similar_groups(empty).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_enough_parts_and_others_do_not(percent):
    r = np.random.default_rng(percent)

    def keys(found):
        found = np.sort(found)
        sums, rarity = (np.append(np.uint64(0), np.cumsum(x, dtype=np.uint64)) for x in (jaccard_join.mix(found), found % np.uint64(9) + np.uint64(1)))
        own, least = jaccard_join.part_keys(found, sums, rarity.astype(np.int64), percent)
        return set(own.tolist()), least

    for n in [*range(1, 40), *range(500, 660, 5)]:
        one, new = (r.integers(0, 2**64, n, np.uint64) for _ in range(2))
        (own, least), (unlike, _) = keys(one), keys(new)
        assert len(own & unlike) < max(least, 1)
        for gone in range(n):
            for more in {0, gone, n * 100 // percent - n}:
                if (gone or more) and more <= n and 100 * (n - gone) >= percent * (n + more):
                    other, needed = keys(np.append(one[gone:], new[:more]))
                    assert len(own & other) >= min(least, needed) > 0


def test_unlike_texts_of_few_words_are_not_compared(spark, monkeypatch):
    r, compared = random.Random(4), []
    texts = [" ".join(r.choices("abcdefghijklmnopqrst", k=300)) for _ in range(400)]
    texts += [t + " new end" for t in texts[:5]]  # near copies made up for the test
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")

    def counted(df, label, write=jaccard_join.written):
        made = write(df, label)
        if label == "similar-stars":
            compared.append(made.count())
        return made

    monkeypatch.setattr(jaccard_join, "written", counted)
    got = {i: c for i, _, c in jaccard_join.similar_groups(rows).collect()}
    assert got == {i: i - 400 if i >= 400 else i for i in range(405)}
    assert compared == [5]


def test_rows_without_partner(spark, monkeypatch):
    rows = spark.range(2000).select(F.col("id").alias("k"), (F.col("id") % 3).alias("m")).unionByName(spark.sql("SELECT CAST(NULL AS bigint) k, 1L m"))
    keys = rows.where("k % 7 = 0").select("k", F.lit(0).cast("bigint").alias("m"))
    for bits in (20, 2):
        monkeypatch.setattr(key_filter, "WORD_BITS", bits)
        left = {r.k for r in key_filter.without(rows, keys, "k", "m").collect()}
        assert left == {None, *(k for k in range(2000) if k % 21)}
        assert {k for k in range(0, 2000, 7)} <= {r.k for r in key_filter.perhaps_among(rows, keys, "k").collect()}


def test_repetition_measures_equal_brute_force():
    def longest(words):
        best = [0] * len(words)
        for i in range(len(words)):
            for j in range(len(words)):
                k = 0
                while i != j and max(i, j) + k < len(words) and words[i + k] == words[j + k]:
                    k += 1
                best[i] = max(best[i], k)
        return best

    r = random.Random(2)
    texts = [[r.choice("abc") for _ in range(n)] for n in (0, 1, 2, 7, 30, 30, 30, 55)]
    flat = np.array([ord(w) + 1000 * i for i, t in enumerate(texts) for w in t])
    ends = np.repeat(np.cumsum([len(t) for t in texts]), [len(t) for t in texts])
    found = repetition_rules.longest_repeats(repetition_rules.suffix_ranks(flat, ends), ends)
    assert found.tolist() == [n for t in texts for n in longest(t)]


def test_repetitive_texts_are_rejected(spark, empty):
    r = random.Random(3)
    clean = " ".join(f"{r.choice('abcdefgh')}{r.randrange(500)}" for _ in range(200))
    rows = [(0, clean), (1, "spam eggs " * 100), (2, None), (3, clean + " " + clean), (4, "too short")]
    got = by_id(repetition_rules.repetition_report(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert [got[i].kept for i in range(5)] == [True, False, False, False, False]
    assert got[1].n_repeat_words == 200 and got[2].n_words == 0
    assert repetition_rules.repetition_report(empty).count() == 0


def test_secrets_and_ledger(spark, tmp_path, empty):
    # Credentials made up for the test.
    rows = [(0, 'é token = "abcdef123" x AKIA' + "B" * 16), (1, "PASSWORD:short1 secret=abc"), (2, None), (3, "0a" * 13 + " " + "f" * 23), (None, "token=nobody1")]
    rows += [(9, rows[0][1])]
    versions = spark.createDataFrame(rows, "doc_id bigint, text string")
    ledger = str(tmp_path / "ledger")
    tell = lambda df: {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in df.collect()}
    found = tell(secret_scan.scan_versions(versions, ledger))
    assert found == {0: [("assign", 2, 20), ("access", 24, 44)], 1: [("assign", 0, 15)], 2: [], 3: [("hex", 0, 26)], None: [("assign", 0, 13)], 9: [("assign", 2, 20), ("access", 24, 44)]}
    scanned = secret_scan.read_ledger(spark, ledger).count()
    assert scanned == 5
    # Known contents are not scanned again, a new rule version is.
    assert tell(secret_scan.scan_versions(versions, ledger)) == found
    assert secret_scan.read_ledger(spark, ledger).count() == scanned
    newer = (*secret_scan.RULES[1:], secret_scan.Rule("assign", r"token=([a-z0-9]+)", version=2))
    assert tell(secret_scan.scan_versions(versions, ledger, newer))[1] == []
    assert secret_scan.read_ledger(spark, ledger).where(F.array_contains("rules", "assign@2")).count() == scanned
    assert secret_scan.secret_report(empty).count() == 0


def test_mix_deviates_by_less_than_a_block(spark, docs, empty):
    def plan_of(weights, blocks):
        table = spark.createDataFrame(list(zip(range(len(weights)), map(float, weights), blocks)), "source int, weight double, blocks bigint")
        found = {}
        for r in mixing.plan_slots(table).orderBy("source", "nth").collect():
            assert r.nth == len(found.setdefault(r.source, []))
            found[r.source].append(r.slot)
        return list(found.values())

    cases = [([0.5, 3.1 / 10, 0.19], 100), ([202.9, *[797.1 / 19] * 19], 5000), ([0.1, 333.3, 666.6], 20_000), ([1e-9, 2 / 3, 1 / 3], 3000)]
    for weights, last in cases:
        shares = np.array(weights) / sum(weights)
        plan = plan_of(weights, [int(last * s) + 2 for s in shares])
        assert sorted(s for slots in plan for s in slots)[:last] == list(range(last))
        for slots, share in zip(plan, shares):
            assert np.abs(np.searchsorted(slots, np.arange(last + 1)) - share * np.arange(last + 1)).max() < 1
    # A source that ends early leaves its slots empty, and the others keep their shares.
    rest = plan_of([1, 2, 5], [400, 10, 2000])
    assert all(abs(np.searchsorted(rest[i], t) - t * w / 8) < 1 for i, w in ((0, 1), (2, 5)) for t in range(3200))
    rows = spark.range(9000).selectExpr("id AS doc_id", "CASE WHEN id < 3000 THEN 'a' WHEN id < 8990 THEN 'b' WHEN id < 8999 THEN NULL ELSE 'none' END AS source")
    weights = spark.createDataFrame([("a", 333.3), ("b", 666.6), (None, 0.1), ("none", 0.0)], "source string, weight double")
    placed = mixing.mix_sources(rows, weights, block_size=1).collect()
    assert len(placed) == 9000 and [r.source for r in placed if r.mix_slot is None] == ["none"]
    for source, share in (("a", 0.3333), ("b", 0.6666), (None, 0.0001)):
        slots = np.sort([r.mix_slot for r in placed if r.source == source])
        assert np.abs(np.searchsorted(slots, np.arange(8900)) - share * np.arange(8900)).max() < 1
    got = mixing.mixing_report(docs).collect()
    assert len(got) == docs.count() and all(r.mix_slot is not None for r in got)
    assert mixing.mixing_report(empty).count() == 0


def test_mixing_deals_out_whole_rows_once(spark):
    rows = spark.range(100).selectExpr("id AS doc_id", "nullif(id % 3, 0) AS source")
    with session_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        placed = mixing.mix_sources(rows, mixing.tempered_weights(rows), block_size=1)
        plan = placed._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        assert len({r.mix_slot for r in placed.collect()}) == 100
    assert len(re.findall(r"Exchange\nInput \[\d+\]: \[row#", plan)) == 1


def test_quality_is_learned(spark, empty):
    r = random.Random(4)
    good = lambda: " ".join(r.choice(["river", "stone", "light", "green", "walks", "slowly"]) for _ in range(30))
    bad = lambda: " ".join(r.choice(["river", "stone", "light"]) + "$$$" for _ in range(30))
    rows = [(i, good() if i % 2 else bad()) for i in range(400)] + [(400, None), (401, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    got = quality_classifier.quality_report(docs, labels).collect()
    held = [x for x in got if x.held_out and x.doc_id < 400]
    assert len(got) == 402 and len(held) > 90 and all(0 <= x.score <= 1 for x in got)
    assert sum(x.predicted == x.doc_id % 2 for x in held) >= 0.95 * len(held)
    none = quality_classifier.quality_report(docs, labels.limit(0))
    assert {round(x.score, 6) for x in none.collect()} == {0.5}
    assert quality_classifier.quality_report(empty, labels).count() == 0


def test_web_tokens_are_found_in_linear_time(spark, tmp_path):
    # Strings made up for the test that look like signed tokens.
    token = "eyJ" + "a" * 20 + "." + "b" * 20 + "." + "c" * 20
    texts = ["eyJ" * 300_000, "x " + token, "x" + token, token.replace(".", "..")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = secret_scan.scan_versions(docs, str(tmp_path / "ledger")).where("size(secrets) > 0").collect()
    assert [(r.doc_id, r.secrets[0].kind, r.secrets[0].start) for r in found] == [(1, "web_token", 2)]
