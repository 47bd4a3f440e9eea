"""The pipeline from documents to training sequences, stage by stage. All texts and data are made up."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    pick = random.Random(1)
    words = "the of and to in a is that it was for on are with as they at be this have from or one had by word but not what all were".split()
    good = lambda: " ".join(pick.choice(words) + pick.choice(["", "", "", ",", "."]) for _ in range(80)).capitalize() + "."
    texts = [good() if i % 4 else " ".join(pick.choice(["$$$", "!!!", "CLICK", "xx1", "##"]) for _ in range(60)) for i in range(400)]
    first = texts[1]
    texts += [first, first.replace(" ", "  "), first.replace(" ", " maybe ", 1), first + " Write to jane@example.org now.", None, ""]
    fields = "doc_id long, text string, lang string, source string, n_chars long"
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, fields).write.parquet(os.path.join(path, "documents.parquet"))
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(
        os.path.join(path, "labels.parquet"))
    return path


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    stages = dict(corpus_pipeline.STAGES)
    assert list(stages) == ["quality", "exact copies", "near copies", "personal data", "packing"]
    kept = ids(stages["quality"](spark, docs, folder))
    poor = set(range(0, 400, 4))
    assert len(kept & poor) <= 5 and len(set(range(400)) - poor - kept) <= 10
    assert ids(docs) - ids(stages["exact copies"](spark, docs, folder)) == {400, 401, 405}
    assert ids(docs) - ids(stages["near copies"](spark, docs, folder)) == {400, 401, 402, 403}
    masked = stages["personal data"](spark, docs, folder)
    assert masked.columns == docs.columns and masked.schema == docs.schema
    changed = masked.join(docs.select("doc_id", F.col("text").alias("old")), "doc_id").where("NOT text <=> old").collect()
    assert [r.doc_id for r in changed] == [403] and "jane@" not in changed[0].text and changed[0].n_chars == len(changed[0].text)
    assert ids(stages["packing"](spark, docs, folder)) == ids(docs)


def test_whole_pipeline(spark, folder):
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
    assert len(packed & set(range(0, 400, 4))) <= 5 and not packed & {400, 401, 402, 403}
    assert len(packed) > 270
