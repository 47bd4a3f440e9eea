"""Token counts without token ids.

A byte-level tokenizer first cuts a text into pre-tokens and then splits each
one on its own. So the pieces of every distinct pre-token are counted once and
joined to the pre-token frequencies of each document; the count is the sum of
their products, and no id list is ever built.

Distinct pre-tokens are remembered per Python worker, in a table of bounded
size; a text's own new ones are counted apart, however many there are. That
needs no shuffle: a text never leaves the task that read it.
"""

from __future__ import annotations

import functools
import json
import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from sanaflow.sources.tables import read_table

# How byte-level BPE of this family cuts a text into pre-tokens.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED = 1_000_000


class PieceCounts:
    """Pieces of each pre-token, with a bounded memory of those seen before."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        steps = json.loads(self.tokenizer.to_str())
        plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        if steps["normalizer"] or {k: (steps["pre_tokenizer"] or {}).get(k) for k in plain} != plain:
            raise ValueError(f"{path} does not cut texts the way that is counted here")
        self.cut = regex.compile(PRE_TOKENS).findall
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.known: dict[str, int] = {}

    def count(self, text: str) -> int:
        parts = self.special.split(text)
        frequency = Counter(self.cut(parts[0]))
        for part in parts[1:]:
            frequency.update(self.cut(part))
        new = [w for w in frequency if w not in self.known]
        pieces = {w: len(p) for w, p in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))} if new else {}
        total = sum((pieces[w] if w in pieces else self.known[w]) * n for w, n in frequency.items()) + len(parts) - 1
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
        if len(new) <= REMEMBERED:
            self.known.update(pieces)
        return total


@functools.cache
def piece_counts(path: str) -> PieceCounts:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceCounts(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """Tokens of every row of ``docs(doc_id, text, ...)`` under a byte-level BPE file.

    Returns ``doc_id, n_bytes, n_tokens, over_limit``, one row per input row.
    A null or empty text has no tokens. Strings of special tokens inside a text
    count as one token each, as the tokenizers library does by default. Files
    that cut texts in another way are refused.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = piece_counts(tokenizer)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            tokens = [known.count(t) for t in texts]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
                "n_tokens": pa.array(tokens, pa.int64()), "over_limit": pa.array([n > limit for n in tokens], pa.bool_())})

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a 1024-token context."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, data_dir, "documents"), path)
