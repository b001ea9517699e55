"""The operators applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import (collocations, decontaminate, language_id, licenses, main_text, mixing, periodic_runs, simhash,
                         substring_dedup, surrogates, token_counts, toxicity, vector_search)
from kestrel.tables import read_table

#: Documents scoring this much or more count as toxic.
TOXIC_FROM = 0.3
#: Matches listed for every vector that is searched with.
NEAREST = 20
#: Vocabulary that tokens are counted with, and the most tokens that fit a model.
TOKEN_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
#: Key of the surrogates where the session sets none (``kestrel.surrogate.key``).
DEFAULT_KEY = "change-me"


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row belongs to the quarter that no model learns from."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def toxicity_machine(spark: SparkSession, data_dir: str) -> toxicity.Machine:
    """The toxicity model, trained on the labels of the documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return toxicity.fit(read_table(spark, data_dir, "documents"), labels)


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    machine = toxicity_machine(spark, data_dir)
    return (read_table(spark, data_dir, "documents")
            .select("doc_id", held_out().alias("held_out"), toxicity.toxicity_score("text", machine).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontaminate.contaminated_documents(read_table(spark, data_dir, "documents"),
                                                read_table(spark, data_dir, "benchmark"))


def surrogate_key(spark: SparkSession) -> str:
    return spark.conf.get("kestrel.surrogate.key", DEFAULT_KEY)


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal data replaced by surrogates."""
    return surrogates.replace_personal_data(read_table(spark, data_dir, "documents"), surrogate_key(spark))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix of all sources takes."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"))
    return plan.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                       "row.source", "copies")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that earlier ones have."""
    kept = substring_dedup.remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``NEAREST`` best matches of every twentieth embedding among all others."""
    vectors = read_table(spark, data_dir, "embeddings").filter(
        ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(64) * x.cast("double")))
    return vector_search.top_inner_products(vectors.select("vec_id", whole.alias("vector")), F.col("vec_id") % 20 == 0,
                                            k=NEAREST)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return licenses.license_notices(read_table(spark, data_dir, "documents"))


def main_text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    text = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, data_dir, "documents")
    models = language_id.fit(docs.filter(~held_out()))
    found = language_id.identify_language("text", models)
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def tokens_of_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document. ``tokenizer_dir`` holds ``TOKEN_MODEL``; by default ``TOKENIZER_DIR`` names it."""
    vocabulary = token_counts.read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKEN_MODEL))
    return (read_table(spark, data_dir, "documents")
            .select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                    token_counts.token_count("text", vocabulary).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def phrases_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def runs_of_documents(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: how many, the strongest, and digests of all runs and of the text without them."""
    best = F.col("found.strongest")
    lines = F.transform("found.runs", lambda run: F.concat_ws(",", run.start, run.length, run.period))
    return docs.select("doc_id", periodic_runs.periodic_runs("text").alias("found")).select(
        "doc_id", F.size("found.runs").cast("long").alias("n_runs"), best.start.alias("start"),
        best.length.alias("length"), best.period.alias("period"),
        F.expr("found.strongest.length * 1000 div found.strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("found.text", 256).alias("collapsed_sha256"))
