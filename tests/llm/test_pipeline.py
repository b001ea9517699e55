"""The stages of the document pipeline on a small folder of made-up tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from kestrel.llm import decontaminate


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: plain ones, mild insults, copies, a benchmark passage, an address, nulls and repeats."""
    path = str(tmp_path_factory.mktemp("tables"))
    draw = random.Random(6)
    vocabulary = ["".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(400)]

    def prose(count: int) -> str:
        return " ".join(draw.choices(vocabulary, k=count)) + ". "

    item = prose(40)
    docs = [(i, prose(30) + prose(30), "ab"[i % 2]) for i in range(80)]
    docs += [(100 + i, prose(10) + "you worthless clown, you idiot. " * 4 + prose(10), "a") for i in range(40)]
    docs += [(200 + i, docs[3][1], "b") for i in range(5)]
    docs += [(300, prose(50) + item + prose(50), "a"), (301, prose(30) + "write to jo.doe@mail.example.org", "b"),
             (302, None, "a"), (303, "", None), (304, prose(40), None), (304, docs[5][1], "a")]
    labels = [(i, 1 if 100 <= i < 200 else 0) for i in [*range(80), *range(100, 140)]]
    spark.createDataFrame([(*doc, "en", 1) for doc in docs], "doc_id long, text string, source string, lang string, size int") \
        .write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, prose(40))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_effect(spark, folder):
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        left[name] = [row["doc_id"] for row in docs.collect()]
    plain = set(range(80))
    # A model of so few documents may err on a few of them.
    assert sum(100 <= i < 140 for i in left["toxicity"]) <= 4 and len(plain - set(left["toxicity"])) <= 2
    assert len([i for i in left["near_duplicates"] if i == 3 or 200 <= i < 205]) == 1 and 300 in left["near_duplicates"]
    assert set(left["near_duplicates"]) - set(left["benchmark"]) == {300}
    assert left["personal_data"] and sorted(left["personal_data"]) == sorted(left["benchmark"])
    assert set(left["mixing"]) <= set(left["personal_data"])


def test_whole_pipeline(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert found.count() > 40 and found.filter("text like '%jo.doe@mail%'").count() == 0


def test_large_benchmarks_are_looked_up_in_blocks(spark, folder, monkeypatch):
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    whole = sorted(map(tuple, decontaminate.contaminated_documents(docs, items).collect()))
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 100)
    assert whole == [(300, 1, 1.0)] == sorted(map(tuple, decontaminate.contaminated_documents(docs, items).collect()))
    assert decontaminate.without_benchmark(docs, items).count() == docs.count() - 1
