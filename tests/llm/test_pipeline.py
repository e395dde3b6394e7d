"""The stages that prepare documents for training, on texts made up here."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars int, size string, source_size string, target string, "
           "copies string, _key string, word string, doc string, possible string")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Invented good and poor documents, copies, and one that holds a made-up benchmark item."""
    rng, root = random.Random(8), tmp_path_factory.mktemp("tables")
    good, poor = ([f"{c}{k}" for k in range(300)] for c in "gp")
    item = "Question: " + " ".join(f"q{k}" for k in range(20)) + " Answer: " + " ".join(f"a{k}" for k in range(9))
    texts = {k: " ".join(rng.choices(poor if k % 4 == 0 else good, k=60)) for k in range(400)}
    texts |= {401: texts[1], 402: texts[2] + " end", 403: texts[3] + " " + item, 405: None, 406: ""}
    rows = [(k, t, "en", f"s{k % 3}", 0, *map(str, range(8))) for k, t in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{root}/documents.parquet")
    labels = [(k, int(k % 4 != 0), 0) for k in range(0, 400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return str(root), texts


def test_each_stage_decides_and_keeps_columns(spark, tables):
    root, texts = tables
    docs = spark.read.parquet(f"{root}/documents.parquet")
    ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, root), "test")
        rows = docs.collect()
        assert docs.schema.simpleString() == spark.read.parquet(f"{root}/documents.parquet").schema.simpleString()
        assert all(tuple(r)[5:] == tuple(map(str, range(8))) and r["text"] == texts[r["doc_id"]] for r in rows)
        ids[name] = [r["doc_id"] for r in rows]
    good, single, clean, mixed = ids.values()
    assert {k for k in good if k < 400} == {k for k in range(400) if k % 4}
    assert set(good) - set(single) == {401, 402}
    assert set(single) - set(clean) == {403}
    assert set(mixed) <= set(clean) and max(map(mixed.count, mixed)) <= 2


def test_run_on_whole_and_empty_tables(spark, tables, tmp_path):
    root, _ = tables
    index = corpus_pipeline.run(spark, root)
    assert index.columns == ["doc_id", "start", "n_tokens", "ids_crc32"] and index.count() > 250
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
