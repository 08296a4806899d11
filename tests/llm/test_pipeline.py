"""The whole pipeline on small tables. All documents are made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, source string, n_words int, statistics string"


def write_tables(spark, root, docs, benchmark, labels):
    spark.createDataFrame(docs, DOCUMENTS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")


def stages(spark, root):
    """What each stage but the last keeps, as lists of rows."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, function in corpus_pipeline.STAGES[:-1]:
        docs = function(spark, docs, root)
        assert docs.columns == columns, name
        rows = docs.collect()
        kept[name] = rows
        docs = spark.createDataFrame(rows, DOCUMENTS)
    return kept


def test_each_stage_removes_its_own_kind(spark, workdir):
    rng = random.Random(6)
    written = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    passage = written(15)
    texts = {i: written(60) for i in range(40)}
    texts |= {50: None, 51: "", 52: "too short", 53: texts[3], 54: texts[3], 55: f"{written(40)} {passage} {written(9)}"}
    docs = [(i, t, [None, "a", "b"][i % 3], None, "x") for i, t in texts.items()]
    write_tables(spark, workdir, docs, [("q", passage), ("none", None)], [(1, 1), (2, None)])
    kept = {name: {r.doc_id for r in rows} for name, rows in stages(spark, workdir).items()}
    clean = set(range(40))
    assert kept["quality rules"] == clean | {53, 54, 55}
    assert kept["near-duplicate removal"] == clean | {55}
    assert kept["benchmark decontamination"] == clean
    assert kept["source mixing"] <= clean


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_empty_and_small_tables_run_to_the_end(spark, workdir):
    write_tables(spark, f"{workdir}/empty", [], [], [])
    assert corpus_pipeline.run(spark, f"{workdir}/empty").count() == 0
    text = " ".join(f"word{i}" for i in range(30))
    write_tables(spark, f"{workdir}/one", [(1, text, None, 0, ""), (2, None, None, 0, "")], [], [])
    rows = corpus_pipeline.run(spark, f"{workdir}/one").collect()
    assert {r.doc_id for r in rows} == {1}
