"""Aligned tokens, against a plain Python version over the libraries' own tokens."""

import hashlib
import os
import random
from collections import Counter

import pytest

from stratum.llm import token_alignment
from stratum.llm.bpe import byte_letters
from stratum.llm.token_alignment import align_block, alignment_report, byte_level_side, piece_side


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_groups(texts, paths):
    """For each text, its groups: a list of pairs of id lists."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b, letters = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1]), byte_letters()
    a.encode_special_tokens = True
    spell_a = lambda i: bytes(letters[c] for c in a.id_to_token(i))
    spell_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    for text in texts:
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        places = []
        for side, spell in zip(ids, (spell_a, spell_b)):
            at, ends = 0, []
            for i in side:
                at += len(spell(i))
                ends.append(at)
            places.append(ends)
        if not text or any(b"".join(map(spell, side)) != (" " + text).encode() for side, spell in zip(ids, (spell_a, spell_b))):
            yield []
            continue
        groups, start = [], 0
        for end in sorted(set(places[0]) & set(places[1])):
            groups.append(tuple([i for i, at in zip(side, ends) if start < at <= end] for side, ends in zip(ids, places)))
            start = end
        yield groups


def odd_texts():
    rng = random.Random(11)
    bits = ["the ", "Wörter ", "naïve", "😀", "中文字符", " ", "  ", "\n", "\t", "12345", "<|endoftext|>", "<s>", "</s>", "é", "▁", "\x00", "==", "_", "http://", "ing"]
    yield from (None, "", " ", "a", "a", "under▁score", "x" * 3000, " " * 3000, "the cat " * 500)
    for _ in range(200):
        yield "".join(rng.choices(bits, k=rng.randint(1, 40)))


def test_report_equals_a_plain_version(spark, paths):
    texts = list(odd_texts())
    groups = list(plain_groups(texts, paths))
    links = [Counter((a, b) for left, right in gs for a in left for b in right) for gs in groups]
    held = Counter(pair for found in links for pair in found)
    most = {}
    for (a, _), n in held.items():
        most[a] = max(n, most.get(a, 0))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    rows = {r.doc_id: r for r in alignment_report(docs, *paths).collect()}
    assert len(rows) == len(texts)
    for i, (gs, found) in enumerate(zip(groups, links)):
        told = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in gs)
        assert tuple(rows[i])[1:] == (
            sum(len(a) for a, _ in gs),
            sum(len(b) for _, b in gs),
            len(gs),
            sum(found.values()),
            sum(n for (a, b), n in found.items() if held[a, b] == most[a]),
            sum(n * held[pair] for pair, n in found.items()),
            hashlib.sha256(told.encode()).hexdigest() if gs else "",
        ), texts[i]
    assert alignment_report(docs.limit(0), *paths).count() == 0


def test_pairs_joined_in_parts_are_the_same(paths, monkeypatch):
    sides, texts = (byte_level_side(paths[0]), piece_side(paths[1])), ["one two three " * 50, "", "zwölf 中文 boxes"]
    pairs = lambda made: [sorted(zip(p, n)) for p, n in zip(made["pairs"].to_pylist(), made["links"].to_pylist())]
    whole = align_block(texts, *sides)
    monkeypatch.setattr(token_alignment, "PAIRS_AT_ONCE", 5)
    parts = align_block(texts, *sides)
    assert pairs(whole) == pairs(parts) and whole["n_links"] == parts["n_links"]
