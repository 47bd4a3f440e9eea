"""The manifest against a plain Merkle tree over lists. All texts are made up."""

import hashlib

from sanaflow.llm import manifest


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc[0], doc[2], doc[1], doc[3], doc[4]))


def climb(nodes):
    """The root of a list of nodes, and the siblings of each on the way there, as text."""
    proofs, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            start = place // 8 * 8
            proofs[i] += "".join(nodes[start:place] + nodes[place + 1:start + 8])
            at[i] = place // 8
        nodes = [digest(nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def plain_manifest(docs):
    langs = sorted({d[1] for d in docs}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        members = sorted((d for d in docs if d[1] == lang), key=lambda d: d[0])
        trees[lang] = (members, *climb([leaf(d) for d in members]))
    root, above = climb([trees[lang][1] for lang in langs])
    return {d[0]: (leaf(d), trees[lang][1], root, digest([proof, up]))
            for lang, up in zip(langs, above) for d, proof in zip(trees[lang][0], trees[lang][2])}


def test_layout_keeps_subtrees_together():
    for depths in range(1, 6):
        where = manifest.layout(depths)
        assert [len(d) for d in where] == [8 ** d for d in range(depths)]
        assert sorted(x for d in where for x in d) == list(range(sum(8 ** d for d in range(depths))))
    depth = manifest.layout(4)
    assert depth[0][0] == 0 and list(depth[1]) == list(range(1, 9))
    assert list(depth[2][:2]) == [9, 18] and list(depth[3][:8]) == list(range(10, 18))


def test_manifest_matches_plain_tree(spark, tmp_path):
    """Trees of one and of many blocks, with partly filled last ones."""
    kinds = [(None, 9), ("", 1), ("de", 8), ("en", 2 * 4096 + 1), ("es", 4096), ("fr", 65)] + [(f"x{i}", 2) for i in range(7)]
    docs = [(100_000 * at - 7 * i, lang, None if i % 5 == 0 else f"s{i}", i if i % 7 else None, None if i % 11 == 3 else f"Text Ünö {i}")
            for at, (lang, count) in enumerate(kinds) for i in range(count)]
    rows = spark.createDataFrame(docs, "doc_id long, lang string, source string, n_chars long, text string").selectExpr("*", "'x' AS tree", "1 AS digest").repartition(6)
    path = str(tmp_path / "manifest")
    manifest.build_manifest(rows, path)
    late = spark.createDataFrame([(10 ** 9, "en", None, 1, "new")], "doc_id long, lang string, source string, n_chars long, text string")
    now = rows.selectExpr("doc_id", "lang", "source", "n_chars", "IF(doc_id % 4 = 0, lower(text), text) AS text").union(late)
    expected = plain_manifest(docs)
    changed = {d[0] for d in docs if d[0] % 4 == 0 and d[4] is not None}
    got = {r.doc_id: r for r in manifest.check_documents(now, path).collect()}
    assert not got[10 ** 9].verified and got.pop(10 ** 9).leaf is None
    assert {i: (r.leaf, r.subroot, r.root, r.proof_sha256) for i, r in got.items()} == expected
    assert {i for i, r in got.items() if not r.verified} == changed
    assert all((r.folded_root == r.root) == r.verified for r in got.values())


def test_repeated_null_and_missing_rows(spark, tmp_path):
    fields = "doc_id long, lang string, source string, n_chars long, text string"
    docs = spark.createDataFrame([(None, None, None, None, None), (1, "en", "a", 1, "x"), (1, "en", "a", 1, "x")], fields)
    manifest.build_manifest(docs, str(tmp_path / "three"))
    assert [r.verified for r in manifest.check_documents(docs, str(tmp_path / "three")).collect()] == [True] * 3
    manifest.build_manifest(docs.limit(0), str(tmp_path / "none"))
    assert [r.verified for r in manifest.check_documents(docs, str(tmp_path / "none")).collect()] == [False] * 3
