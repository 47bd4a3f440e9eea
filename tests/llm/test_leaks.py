"""Benchmark passages against a plain search of all windows. All texts are made up."""

import random
import re

from sanaflow.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def test_leaks_match_plain_search(spark, corpus, texts):
    pick = random.Random(2)
    long = sorted(t for t in texts.values() if len(words(t)) > 40)
    items = [(i, " ".join(words(pick.choice(long))[3:3 + n]).upper()) for i, n in enumerate([30, 10, 11, 25, 9, 3, 40])]
    items += [(7, None), (8, "!!"), (9, "É é ß"), (10, "Word, word"), (11, items[0][1]), (None, items[1][1]), (12, "never seen anywhere")]
    benchmark = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, words int")
    runs = {}
    for item, text in items:
        found = words(text)
        size = min(10, len(found))
        for at in range(len(found) - size + 1 if found else 0):
            runs.setdefault(tuple(found[at:at + size]), set()).add(item)
    expected = {}
    for doc, text in texts.items():
        found, places, held = words(text), set(), set()
        for size in {len(r) for r in runs}:
            for at in range(len(found) - size + 1):
                if run := runs.get(tuple(found[at:at + size])):
                    places |= set(range(at + 1, at + size + 1))
                    held |= {str(i) for i in run if i is not None}
        expected[doc] = (len(found), sorted(places), held)
    got = {r.doc_id: (r.n_words, r.places, set(r["items"])) for r in decontamination.find_leaks(corpus, benchmark).collect()}
    assert got == expected
    clean = {doc for doc, (_, places, _) in expected.items() if not places}
    assert 0 < len(clean) < len(expected)

    whole = decontamination.remove_leaks(corpus, benchmark, whole=True)
    assert {r.doc_id for r in whole.collect()} == clean and whole.columns == corpus.columns
    cut = {r.doc_id: r.text for r in decontamination.remove_leaks(corpus, benchmark).collect()}
    for doc, text in texts.items():
        places = set(expected[doc][1])
        assert words(cut[doc]) == [w for at, w in enumerate(words(text), 1) if at not in places]
        assert places or (cut[doc] or "") == text


def test_large_benchmark_in_parts(spark, corpus, monkeypatch):
    """A benchmark that exceeds one hash table gives the same leaks."""
    benchmark = corpus.selectExpr("doc_id AS item_id", "text").where("item_id % 5 = 0 AND length(text) < 2000")
    one = sorted(decontamination.find_leaks(corpus, benchmark).collect())
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", 200_000)
    many = sorted(decontamination.find_leaks(corpus, benchmark).collect())
    assert [(r.doc_id, r.places, sorted(r["items"])) for r in one] == [(r.doc_id, r.places, sorted(r["items"])) for r in many]


def test_repeated_ids_and_empty_tables(spark):
    leak = "one two three four five six seven eight nine ten"
    benchmark = spark.createDataFrame([(1, leak)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"a {leak} b"), (1, f"a {leak} b"), (1, "clean"), (None, leak), (None, None)], "doc_id long, text string")
    assert sorted(len(r.places) for r in decontamination.find_leaks(docs, benchmark).collect()) == [0, 0, 10, 10, 10]
    assert sorted("-" if r.text is None else r.text for r in decontamination.remove_leaks(docs, benchmark).collect()) == ["", "-", "a b", "a b", "clean"]
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == 0
    assert {r.n_words for r in decontamination.find_leaks(docs, benchmark.limit(0)).collect() } == {0, 1, 10, 12}
