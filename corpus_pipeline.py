"""Corpus pipeline: toxicity filtering, deduplication, decontamination, mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages but the last return a subset of their input rows with the schema unchanged. Null text is
treated as an empty string, and empty input produces empty output.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from marketflow.llm import queries
from marketflow.llm.decontamination import drop_contaminated
from marketflow.llm.jaccard import drop_near_duplicates
from marketflow.llm.mixing import mix_sources
from marketflow.llm.tasks import materialize
from marketflow.llm.toxicity import drop_toxic
from marketflow.sources.scratch import new_scratch_path

# Cap at one epoch so that mixing does not reintroduce duplicates after deduplication.
MIXTURE_CONFIG = replace(queries.RECIPE, corpus_share=0.8, max_epochs=1)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the documents' labels and drop the rows it scores as toxic."""
    return drop_toxic(docs, queries.train_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest doc_id) per near-duplicate cluster, plus rows with a null doc_id."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item."""
    return drop_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample 80% of the tokens, matching the target source weights as closely as possible."""
    return mix_sources(docs, MIXTURE_CONFIG).select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row to token shards, and return doc_id, start, n_tokens and ids_crc32."""
    return queries.store_tokens(docs, new_scratch_path(spark))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_to_target_weights),
    ("token_shards", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
