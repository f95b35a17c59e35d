"""The corpus pipeline from documents to token ids, on rows made up for the test."""

import random

import corpus_pipeline
from stratum.llm.jobs import tokenizer_path

SCHEMA = "doc_id bigint, text string, source string, n_chars bigint, owner string, line string"


def test_odd_rows_and_empty_table(spark, tmp_path):
    from tokenizers import Tokenizer

    r = random.Random(6)
    text = lambda: " ".join(f"{r.choice('abcdefgh')}{r.randrange(900)}" for _ in range(150))
    first, twice, nameless = text(), text(), text()
    rows = [(1, first), (2, first + " end"), (3, None), (4, twice), (4, twice), (None, nameless), (5, ""), (6, "spam eggs " * 90)]
    docs = spark.createDataFrame([(i, t, None if i == 1 else "s", None if t is None else len(t), "x", None) for i, t in rows], SCHEMA)
    docs.write.parquet(str(tmp_path / "some/documents.parquet"))
    docs.limit(0).write.parquet(str(tmp_path / "none/documents.parquet"))

    kept = corpus_pipeline.run(spark, str(tmp_path / "some")).collect()
    assert sorted((x.doc_id or 0, x.text) for x in kept) == [(0, nameless), (1, first), (4, twice), (4, twice)]
    library = Tokenizer.from_file(tokenizer_path())
    assert all(x.ids == library.encode(x.text, add_special_tokens=False).ids for x in kept)
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
