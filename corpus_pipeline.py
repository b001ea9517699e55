"""From raw documents to a training mix.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps;
the result is written and read again before the next stage starts.

1. toxicity: documents that the toxicity model rejects go.
2. near_duplicates: one document of each SimHash group stays.
3. benchmark: documents that contain benchmark items go.
4. personal_data: personal data is replaced by surrogates.
5. mixing: sources are repeated or thinned out to their target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.llm import decontaminate, mixing, queries, simhash, surrogates, toxicity
from kestrel.llm.frames import staged
from kestrel.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    machine = queries.toxicity_machine(spark, data_dir)
    return docs.filter(toxicity.toxicity_score("text", machine) < queries.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.without_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontaminate.without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return surrogates.replace_personal_data(docs, queries.surrogate_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mix(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
