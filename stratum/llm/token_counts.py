"""Count the tokens of texts without keeping the tokens.

Texts go to the tokenizer's library in batches of about equal size in bytes, so a batch of long
texts needs no more memory than one of short texts. A byte-level tokenizer cuts its input before
a space that follows a visible character whatever stands around it, so long texts are split
there and the parts counted on their own; the sum is the count of the whole text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import annotate, texts_of

BATCH_CHARS = 1 << 18
PART_CHARS = 1 << 14
_BOUNDARY = re.compile(r"(?<=[!-~])(?= [!-~])")


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a text at the first safe boundary after every ``size`` characters.

    A safe boundary is a space between two visible ASCII characters. Without one, the rest of
    the text stays whole.
    """
    start = 0
    while len(text) - start > size:
        cut = _BOUNDARY.search(text, start + size)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def _can_split(path: str) -> bool:
    """Whether the tokenizer cuts words as byte-level ones do, without a step that sees the whole text."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    pre = spec.get("pre_tokenizer") or {}
    plain = all(not (t["lstrip"] or t["rstrip"] or " " in t["content"]) for t in spec.get("added_tokens", []))
    return plain and not spec.get("normalizer") and pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space")


def _counter(path: str):
    """A function from a list of texts to their token counts, and whether texts may be split."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)], False
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    return lambda texts: [len(e) for e in library.encode_batch_fast(texts, add_special_tokens=False)], _can_split(path)


def count_tokens(docs: DataFrame, tokenizer: str, *, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each text as a long column.

    ``tokenizer`` is the path of a ``.json`` file of the tokenizers library or a ``.model`` file
    of sentencepiece, readable on every executor. NULL and empty texts have 0 tokens. Repeated
    rows are counted each. A column named like ``into`` is replaced.
    """

    def start():
        count, split = _counter(tokenizer)

        def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            totals = [0] * batch.num_rows
            waiting: list[str] = []
            owners: list[int] = []
            size = 0

            def flush():
                for row, n in zip(owners, count(waiting)):
                    totals[row] += n
                waiting.clear()
                owners.clear()

            for row, whole in enumerate(texts_of(batch, text)):
                for part in parts(whole) if split else (whole,):
                    waiting.append(part)
                    owners.append(row)
                    size += len(part)
                    if size >= BATCH_CHARS:
                        flush()
                        size = 0
            if waiting:
                flush()
            return {into: pa.array(totals, pa.int64())}

        return compute

    return annotate(docs, f"`{into}` bigint", start)


def token_report(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more tokens than ``limit``."""
    counted = count_tokens(docs.select("doc_id", "text"), tokenizer)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
