"""Hand-built corpora for the tests; all texts and data in them are made up."""

import os
import random

import pytest

ODD_TEXTS = [None, "", " \t\n ", "a", "!!!", "the of", "word " * 5000, "x" * 40000, "é É ß İ Σ", "中文 字符", "a\x00b\x1fc"]


@pytest.fixture(scope="session")
def corpus(spark):
    """Odd texts, exact copies, near copies and shared passages, with clashing extra columns."""
    pick = random.Random(4)
    words = [f"w{i}" for i in range(900)] + "the of and to in a is that".split() * 40
    base = [[pick.choice(words) for _ in range(150)] for _ in range(6)]
    texts = list(ODD_TEXTS)
    for i in range(240):
        near = [w if pick.random() > 0.012 else f"z{pick.randrange(9)}" for w in pick.choice(base)]
        other = [pick.choice(words) for _ in range(pick.randrange(60))]
        texts.append(pick.choice([" ".join(near), "  ".join(other), " ".join(other + pick.choice(base)[20:70]), " ".join(base[0])]))
    ids = [3 * i - 7 for i in range(len(texts))]
    pick.shuffle(ids)
    rows = [(i, t, None, f"s{i % 3}", -1, b"x") for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long, content binary").repartition(5)


@pytest.fixture(scope="session")
def texts(corpus):
    return {r.doc_id: r.text or "" for r in corpus.select("doc_id", "text").collect()}


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
