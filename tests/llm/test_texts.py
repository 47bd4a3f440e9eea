"""Encoders against the tokenizers library, spans against plain regular expressions, and the classifiers."""

import os
import re

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sanaflow.llm import bpe, fingerprints, packing, personal_data, quality, token_counts, toxicity
from sanaflow.llm.labels import labelled

# Made-up personal data; none of it belongs to anyone.
PRIVATE = ["a@b.cc%d@e.ff", "x@a.b.%c@d.e", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4", "+1 (((( 23", "😀 +49 (171) 555-12345",
           "4111 1111 1111 1111 x4111-1111-1111-1112", "a@" + "b." * 9000 + "c", "1" * 30000,
           "GB82 WEST 1234 5698 7654 32 token = " + "ab12" * 10, None]


def test_bpe_round_trip(corpus, texts, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    extra = ["<|endoftext|>a<|startoftext|>", "it's we'LL", "ab" * 5000]
    encode = bpe.word_bpe(path).encode
    for text in extra:
        assert [int(i) for w in encode(text) for i in w[0].split()] == library.encode(text, add_special_tokens=False).ids
    for r in bpe.encode_documents(corpus, path).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids) == (len(ids), " ".join(map(str, ids)))
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_token_counts(corpus, texts, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for r in token_counts.count_tokens(corpus, path, limit=100).collect():
        n = len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_tokens, r.over_limit, r.n_bytes) == (n, n > 100, len(texts[r.doc_id].encode()))


def test_token_counts_beyond_the_memory(tokenizers, monkeypatch):
    """Texts with more different pre-tokens than are remembered, before and after common ones."""
    monkeypatch.setattr(token_counts, "REMEMBERED", 50)
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library, counts = Tokenizer.from_file(path), token_counts.PieceCounts(path)
    for text in ("a few words", " ".join(f"a{i} few words{i * i}" for i in range(200)), "a few other words", "", "more of a few words " * 9) * 2:
        assert counts.count(text) == len(library.encode(text, add_special_tokens=False).ids)
        assert len(counts.known) <= 50
    with pytest.raises(ValueError):
        token_counts.PieceCounts(os.path.join(tokenizers, "word_bpe_49k.json"))


def test_personal_data(spark):
    def luhn(number):
        return sum(int(c) if i % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(c)] for i, c in enumerate(reversed(number))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    docs = spark.createDataFrame(list(enumerate(PRIVATE)), "doc_id long, text string")
    for r in personal_data.find_spans(docs).collect():
        expected = sorted((m.start(), k, m.end()) for k, (_, p, ok) in enumerate(kinds) for m in re.finditer(p, PRIVATE[r.doc_id] or "") if ok(m.group()))
        assert [(s.start, s.order, s.end) for s in r.spans if s.kind in personal_data.BASE] == expected
    masked = {r.doc_id: r.text for r in personal_data.mask_documents(docs).collect()}
    assert masked[8] == "[IBAN] token = [SECRET]"
    assert masked[5].startswith("[CARD] x4111") and masked[9] is None


def test_fingerprints(spark):
    text = "The quick fox and the lazy dog sat on a wall in the warm sun"
    rows = [(1, text, text.upper() + "!", "something else entirely"), (2, None, "", "x"), (3, "!!", "!!", None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, edited string, other string")
    texts = texts.withColumns({"signatures": fingerprints.signatures(texts["text"]), "other_signatures": fingerprints.signatures(texts["other"])})
    got = {r.doc_id: r for r in fingerprints.compare_versions(texts).collect()}
    assert got[1].fingerprint == got[1].edited_fingerprint and got[1].near_edited == 1 and got[1].near_next == 0
    assert (got[2].fingerprint, got[2].near_edited, got[2].near_next) == ("", 1, 0)
    assert got[3].near_edited == 1


def test_fingerprints_without_common_words(spark):
    """Every part of a list counts."""
    items = [f"item{i}" for i in range(60)]
    texts = [items, items[:30], items[:30] + items[:29:-1], items[:40] + ["the"] + items[40:]]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    whole, half, turned, marked = (set(r.signatures) for r in fingerprints.fingerprinted(rows).orderBy("doc_id").collect())
    assert (len(whole), len(half)) == (10, 5)
    assert half < whole and half < turned and whole & turned == half
    assert len(whole & marked) == 7


def test_best_fit():
    assert packing.best_fit([6, 5, 4, 3, 2], [0, 1, 0, 2, 3], [-1] * 5, 10) == [0, 1, 1, 0, 2]
    assert packing.best_fit([5, 5, 5], [-1] * 3, [0, 0, -1], 10) == [0, 1, 0]


def test_packing(spark):
    rows = [(i, n, f"s{i % 7}" if i % 5 else None, i // 2) for i, n in enumerate([None, 0, 25, 10, 10] + [1 + i % 9 for i in range(300)])]
    packed = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, length long, source string, cluster long"), 10).toPandas()
    assert packed.groupby("doc_id")["length"].sum().tolist() == [n or 0 for _, n, _, _ in rows]
    assert packed["bin_id"].isna().sum() == 2
    held = packed.dropna().assign(source=lambda p: p["doc_id"].map({r[0]: r[2] for r in rows}), cluster=lambda p: p["doc_id"] // 2)
    assert held.groupby("bin_id")["length"].sum().max() == 10
    for column in ("source", "cluster"):
        assert not held.dropna(subset=[column]).duplicated(["bin_id", column]).any()


def test_classifiers(spark):
    """Made-up insults mark toxic texts; signs after every word mark poor ones."""
    def text(i, toxic, poor):
        words = [f"w{(i * 31 + k * k) % 400}" for k in range(40)]
        if toxic:
            words[i % 40] = words[i * 7 % 40] = f"grumpf{i % 5}"
        return " ".join(w + "$$" * poor for w in words)

    rows = [(i, text(i, i % 4 == 0, 0), float(i % 4 == 0)) for i in range(1200)]
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, label double"))
    assert ((model.score([text(i, i % 2, 0) for i in range(2000, 2100)]) >= 0.5) == [i % 2 == 1 for i in range(100)]).all()
    assert model.score(["", "  "]).max() < 0.5

    docs = spark.createDataFrame([(i, text(i, 0, i % 3 == 0)) for i in range(300)] + [(900, None)], "doc_id long, text string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 300, (F.col("doc_id") % 3 > 0).cast("int")).alias("quality"))
    fitted = quality.fit(labelled(docs, labels, "quality", 200))
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, fitted).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 > 0) for i in range(300)) and 0 <= scores[900] <= 1
    numbers = [quality.statistics(text(i, 0, i % 2)) for i in range(20)]
    expected = [fitted.predictProbability(Vectors.dense(n))[1] for n in numbers]
    assert np.allclose(quality.FlatTrees(fitted).probability(np.array(numbers)), expected)
    one_class = labelled(docs, labels.where("quality = 1"), "quality", 200)
    assert quality.fit(one_class) is None and quality.score_quality(docs, None).where("score <> 0.5").count() == 0
    assert toxicity.score_toxicity(docs, toxicity.fit(one_class.limit(0))).count() == 301


def test_toxicity_with_balanced_classes(spark):
    """Made-up insults mark one half of the texts, made-up courtesies the other."""
    def text(i):
        words = [f"w{(i * 31 + k * k) % 400}" for k in range(40)]
        words[i % 40] = words[i * 7 % 40] = f"{'grumpf' if i % 2 else 'plimsy'}{i // 2 % 5}"
        return " ".join(words)

    model = toxicity.fit(spark.createDataFrame([(i, text(i), float(i % 2)) for i in range(1200)], "doc_id long, text string, label double"))
    assert model.weights.min() < 0 < model.weights.max()
    assert ((model.score([text(i) for i in range(2000, 2100)]) >= 0.5) == [i % 2 == 1 for i in range(100)]).all()


def test_toxic_phrase_of_ordinary_words(spark):
    """In the made-up toxic texts two ordinary words stand side by side, in the others apart."""
    def text(i):
        words = [f"w{(i * 31 + k * k) % 401}" for k in range(40)]
        at = i * 7 % 30
        words[at], words[at + (1 if i % 2 else 5)] = "go", "home"
        return " ".join(words)

    model = toxicity.fit(spark.createDataFrame([(i, text(i), float(i % 2)) for i in range(1200)], "doc_id long, text string, label double"))
    assert ((model.score([text(i) for i in range(2000, 2100)]) >= 0.5) == [i % 2 == 1 for i in range(100)]).all()


def test_words_that_are_only_more_frequent_in_toxic_texts(spark):
    """Sixty made-up words are three times as frequent in toxic texts, but occur in all."""
    def text(i):
        share = np.ones(600)
        share[:60] *= 3 if i % 2 else 1
        return " ".join(f"q{w}z" for w in np.random.default_rng(i).choice(600, 200, p=share / share.sum()))

    model = toxicity.fit(spark.createDataFrame([(i, text(i), float(i % 2)) for i in range(1500)], "doc_id long, text string, label double"))
    right = (model.score([text(i) for i in range(2000, 2300)]) >= 0.5) == (np.arange(300) % 2 == 1)
    assert right.mean() > 0.95


def test_toxicity_with_weights_in_a_table(spark):
    """Made-up insults; the weights give the same scores whether tasks hold them all or not."""
    def text(i):
        words = [f"w{(i * 31 + k * k) % 400}" for k in range(40)]
        words[i % 40] = words[i * 7 % 40] = f"{'grumpf' if i % 2 else 'plimsy'}{i // 2 % 5}"
        return " ".join(words)

    examples = spark.createDataFrame([(i, text(i), float(i % 2)) for i in range(1200)], "doc_id long, text string, label double")
    docs = examples.select("doc_id", "text").union(spark.createDataFrame([(-1, None), (-2, " ")], "doc_id long, text string"))
    held, joined = toxicity.fit(examples), toxicity.fit(examples, most_sent=1)
    assert held.table is None and joined.table is not None
    scores = [dict(map(tuple, toxicity.score_toxicity(docs, model).collect())) for model in (held, joined)]
    assert len(scores[0]) == 1202 and scores[0].keys() == scores[1].keys()
    assert np.allclose([scores[0][i] for i in scores[0]], [scores[1][i] for i in scores[0]])
