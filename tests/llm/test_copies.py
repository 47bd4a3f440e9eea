"""Exact copies, near copies and repeated passages against plain Python versions."""

import os
import re
from collections import Counter

from tests.oracle import assert_same, duck

from sanaflow.llm import exact_dedup, repeats, similarity
from sanaflow.session import work_dir


def test_exact_copies_match_sql(spark, data_root, monkeypatch):
    monkeypatch.setattr("tests.oracle.TABLES", ["documents"])
    folder = os.path.join(data_root, "odd")
    columns, expected = duck(folder, exact_dedup.EXACT_COPIES_SQL)
    assert_same(exact_dedup.find_exact_copies(spark, folder).collect(), expected, columns)


def test_index_remembers_earlier_batches(spark):
    path = work_dir(spark, "index_test")
    first = spark.createDataFrame([(5, "a  b"), (9, None)], "doc_id long, text string")
    later = spark.createDataFrame([(1, "a\tb"), (2, ""), (3, "new"), (4, "new ")], "doc_id long, text string")
    exact_dedup.deduplicate(first, exact_dedup.DigestIndex(spark, path, 4))
    for buckets in (4, 64):  # the second time changes nothing, nor does another number of buckets
        index = exact_dedup.DigestIndex(spark, path, buckets)
        got = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.deduplicate(later, index).collect()}
        assert got == {1: (5, False), 2: (9, False), 3: (3, True), 4: (4, True)}
        assert index.read().count() == 4


def test_repeats_match_brute_force(corpus, texts, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 20_000)
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        expected[i] = len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.remove_repeats(corpus).collect()}
    assert got == expected
    assert sum(n for _, n, _ in expected.values()) > 5000


def test_near_duplicates_match_brute_force(corpus, texts, monkeypatch):
    monkeypatch.setattr(similarity, "PART_SHINGLES", 3000)  # so that large groups are cut into parts
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = {i: [j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) - 1e-9] for i in sets}
    root = {}
    for i in sorted(sets):
        todo = [] if i in root else [i]
        while todo:
            j = todo.pop()
            if j not in root:
                root[j] = i
                todo += links[j]
    got = {r.doc_id: (r.class_id, r.n_links) for r in similarity.near_duplicates(corpus).collect()}
    assert got == {i: (root[i], len(links[i])) for i in sets}
    assert max(Counter(root.values()).values()) > 20


def test_empty_tables(corpus):
    none = corpus.limit(0)
    assert repeats.remove_repeats(none).count() == 0
    assert similarity.near_duplicates(none).count() == 0
