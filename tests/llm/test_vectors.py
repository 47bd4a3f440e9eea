"""Vector codes against a plain search in Python integers."""

import hashlib
import math
import os
import random

import numpy as np
import pytest

from sanaflow.llm import vector_codes


def distance(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def plain_codes(vectors, parts=8, entries=16, rounds=6):
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in vectors
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v, _ in kept}
    books = [[cut[i][p] for i, _, _ in kept[:entries]] for p in range(parts)]
    near = lambda x, book: min(range(len(book)), key=lambda e: (distance(x, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for v in cut.values():
                members[near(v[p], book)].append(v[p])
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else e for e, m in zip(book, members)]
    code = {i: [near(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    error = {i: sum(distance(v[p], books[p][code[i][p]]) for p in range(parts)) for i, v in cut.items()}
    of = {i: label for i, _, label in kept}
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return {(i, "".join(f"{c:02x}" for c in code[i]), error[i], sum(error[j] for j in of if of[j] == of[i]), digest) for i in of}


def test_search_finds_the_first_nearest_entry():
    draw = np.random.default_rng(3)
    for spread in (2, 5, 1000):
        points, entries = draw.integers(-spread, spread, (500, 4)), draw.integers(-spread, spread, (16, 4))
        apart = ((points[:, None] - entries) ** 2).sum(2)
        best, error = vector_codes.nearest(points, entries)
        assert (best == apart.argmin(1)).all() and (error == apart.min(1)).all()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(5)
    rows = [(3 * i, [draw.gauss(i % 4, 1) for _ in range(16)], i % 3 or None) for i in range(300)]
    rows += [(3 * i + 1, rows[i][1], 1) for i in range(40)]
    rows += [(-1, None, 1), (-2, [1.0, None] * 8, 1), (-3, [float("nan")] * 16, 2), (-4, [float("-inf")] * 16, 2)]
    path = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame([(*r, 0.5) for r in rows], "vec_id long, embedding array<double>, label int, error double") \
        .repartition(4).write.parquet(os.path.join(path, "embeddings.parquet"))
    return path, rows


def test_codes_match_plain_search(spark, folder):
    path, rows = folder
    assert {tuple(r) for r in vector_codes.vector_code_table(spark, path).collect()} == plain_codes(rows)


def test_decoded_vectors_are_close(spark, folder):
    path, rows = folder
    points = vector_codes.fixed_point(spark.read.parquet(f"{path}/embeddings.parquet"))
    books = vector_codes.fit_codebooks(points)
    codes = vector_codes.encode(points, books)
    errors = {r.vec_id: r.error for r in codes.collect()}
    vectors = {i: v for i, v, _ in rows}
    for r in vector_codes.decode(codes, books).collect():
        exact = [math.floor(4096 * x) for x in vectors[r.vec_id]]
        assert distance([round(4096 * x) for x in r.embedding], exact) == errors[r.vec_id]


def test_few_and_no_vectors(spark):
    rows = spark.createDataFrame([(1, [1.0] * 8, None), (2, [1e30] * 8, 1), (2, [1.0] * 7, 1), (3, [], 1)],
                                 "vec_id long, embedding array<float>, label int")
    points = vector_codes.fixed_point(rows)
    assert {(r.vec_id, r.code, r.error) for r in vector_codes.encode(points, vector_codes.fit_codebooks(points)).collect()} \
        == {(1, "00" * 8, 0), (2, "01" * 8, 0)}
    none = points.limit(0)
    assert vector_codes.encode(none, vector_codes.fit_codebooks(none)).count() == 0
