"""Exact byte-pair encoding by dynamic programming over prefixes.

The encoding of every prefix of a word ends in exactly one token. That token
is found from left to right: an automaton over the vocabulary lists the tokens
that end at a position, and the right one is the token that may follow the
last token of the prefix before it. Two tokens may stand side by side if
encoding their joined text gives just these two. Following the last tokens
back from the end of the word gives its ids.

Words repeat, so each worker remembers the most recently used ones.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from sanaflow.sources.tables import read_table

WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
END = ""  # stands for the word end inside the automaton
REMEMBERED = 300_000


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies use for each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a lower-casing BPE file whose words end in ``</w>``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.vocab: dict[str, int] = spec["model"]["vocab"]
        self.rank = {tuple(pair): i for i, pair in enumerate(spec["model"]["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.text_of = {i: t for t, i in (self.vocab | self.special).items()}
        self.normalise = Tokenizer.from_file(path).normalizer.normalize_str
        self.cut = regex.compile(WORDS).findall
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.letters = byte_letters()
        self.automaton = ahocorasick.Automaton()
        for token, i in self.vocab.items():
            key = token.removesuffix(WORD_END) + END if token.endswith(WORD_END) else token
            self.automaton.add_word(key, (i, len(key)))
        self.automaton.make_automaton()
        self.fits: dict[tuple[int, int], bool] = {}
        self.recent: dict[str, tuple[str, str, int]] = {}
        self.older: dict[str, tuple[str, str, int]] = {}

    def units(self, token: int) -> list[str]:
        text = self.text_of[token]
        if text.endswith(WORD_END):
            text = text.removesuffix(WORD_END)
            return [*text[:-1], text[-1:] + WORD_END]
        return [*text]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether ``right`` can come after ``left`` (-1: nothing) in an encoding."""
        known = self.fits.get((left, right))
        if known is None:
            want = [self.text_of[t] for t in (left, right) if t >= 0]
            units = [u for t in (left, right) if t >= 0 for u in self.units(t)]
            while len(units) > 1:
                rank, at = min((self.rank.get(pair, len(self.rank)), k) for k, pair in enumerate(zip(units, units[1:])))
                if rank == len(self.rank):
                    break
                units[at:at + 2] = [units[at] + units[at + 1]]
            known = units == want
            if len(self.fits) >= 4 * REMEMBERED:
                self.fits.clear()
            self.fits[left, right] = known
        return known

    def encode_word(self, word: str) -> list[int]:
        """Ids of one normalised word."""
        letters = "".join([self.letters[b] for b in word.encode()]) + END
        n = len(letters)
        last: list[tuple[int, int] | None] = [None] * (n + 1)  # of each prefix: last token and where it starts
        last[0], fits = (-1, 0), self.fits
        for at, (token, length) in self.automaton.iter(letters):
            before = last[at + 1 - length]
            if before and last[at + 1] is None and at != n - 2:
                known = fits.get((before[0], token))
                if known or known is None and self.may_follow(before[0], token):
                    last[at + 1] = (token, at + 1 - length)
        ids, at = [], n
        while at:
            token, at = last[at]
            ids.append(token)
        return ids[::-1]

    def word(self, word: str) -> tuple[str, str, int]:
        """A word's ids and token texts, each joined by spaces, and their number."""
        found = self.recent.get(word)
        if found is None:
            found = self.older.get(word)
            if found is None:
                ids = self.encode_word(word)
                found = " ".join(map(str, ids)), " ".join([self.text_of[i] for i in ids]), len(ids)
            if len(self.recent) >= REMEMBERED:
                self.recent, self.older = {}, self.recent
            self.recent[word] = found
        return found

    def normalised(self, text: str) -> str:
        if "Σ" not in text and unicodedata.is_normalized("NFC", text):
            return text.lower()  # the same as the tokenizer's own normaliser, but faster
        return self.normalise(text)

    def encode(self, text: str) -> list[tuple[str, str, int]]:
        out = []
        for k, part in enumerate(self.cut_special(text)):
            if k % 2:
                out.append((str(self.special[part]), part, 1))
            elif part:
                recent = self.recent
                for w in self.cut(self.normalised(part)):
                    out.append(recent.get(w) or self.word(w))
                    recent = self.recent
        return out


@functools.cache
def word_bpe(path: str) -> WordBpe:
    return WordBpe(path)


def encode_documents(docs: DataFrame, tokenizer: str, digests: bool = False) -> DataFrame:
    """Encode every row of ``docs(doc_id, text, ...)`` and decode it again.

    Returns ``doc_id, n_tokens, ids, decoded``: the ids joined by one space and
    the text that decoding them gives. With ``digests``, ``ids_sha256`` and
    ``decoded_sha256`` take the place of the two long columns. A null or empty
    text has no ids and decodes to an empty text.
    """
    names = ("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(tokenizer)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = bpe.encode(text.as_py() or "")
                both = [" ".join([w[k] for w in words]) for k in (0, 1)]
                rows.append((sum([w[2] for w in words]),
                             *([hashlib.sha256(s.encode()).hexdigest() for s in both] if digests else both)))
            counts, ids, texts = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n_tokens": pa.array(counts, pa.int64()),
                                              names[0]: pa.array(ids, pa.string()), names[1]: pa.array(texts, pa.string())})

    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id long, n_tokens long, {names[0]} string, {names[1]} string")


def encoded_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the decoded text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(read_table(spark, data_dir, "documents"), path, digests=True)
