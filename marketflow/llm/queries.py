"""Corpus queries that run each operator with production settings on the tables in a directory.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic), `benchmark`
(item_id, text) and `pages` (page_id, url, html). Jobs write their output files to a new directory
under `spark.checkpoint.dir`.
"""

import os
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    regexp_replace,
    sha2,
    substring_index,
    transform,
    trim,
)

from marketflow.llm import quality, secret_scan, toxicity, warc
from marketflow.llm.decontamination import find_benchmark_overlaps
from marketflow.llm.jaccard import jaccard_join
from marketflow.llm.mixing import WILDCARD, MixtureConfig, mix_sources
from marketflow.llm.pii import find_pii_spans
from marketflow.llm.pii_kinds import PII_KINDS
from marketflow.llm.substrings import remove_repeated_passages
from marketflow.llm.text_measures import TextMetrics
from marketflow.llm.token_shards import (
    ShardSettings,
    read_documents,
    write_token_shards,
)
from marketflow.operators.joins import lookup_join
from marketflow.sources.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"

# Target mixture: the source numbers in each domain, and weights relative to sibling groups.
_DOMAIN_SOURCES = {"web": range(10), "news": range(10, 16), "books": range(16, 20)}
RECIPE = MixtureConfig(
    domains={
        f"src{n}": domain
        for domain, source_ids in _DOMAIN_SOURCES.items()
        for n in source_ids
    },
    weights={
        ("web",): 45,
        ("news",): 25,
        ("books",): 25,
        ("other",): 5,
        (WILDCARD, "en"): 11,
        (WILDCARD, "de"): 3,
        (WILDCARD, "es"): 3,
        (WILDCARD, "fr"): 3,
    },
    max_epochs=2,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts by kind and a hash of high-confidence spans."""
    pii_df = find_pii_spans(table(spark, data_dir, "documents"))
    return _summarize_spans(
        pii_df, [kind.name for kind in PII_KINDS if kind.is_certain]
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts and a hash of its deduplicated text."""
    deduped_df = remove_repeated_passages(table(spark, data_dir, "documents"))
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return jaccard_join(table(spark, data_dir, "documents"))


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as compressed token ids and summarize each from the written shards."""
    return store_tokens(table(spark, data_dir, "documents"), new_scratch_path(spark))


def store_tokens(
    docs: DataFrame, store_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write `docs` to a token store, and read back doc_id, start, n_tokens and the ids' CRC-32."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_shards(docs, store_dir, ShardSettings(tokenizer_file))
    decoded_df = read_documents(docs.sparkSession, store_dir)
    return decoded_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a mixture the same size as the corpus, returning one row per sample."""
    samples_df = mix_sources(table(spark, data_dir, "documents"), RECIPE)
    leaf_cols = ["domain", "document.lang", "document.source"]
    return samples_df.select(
        "document.doc_id", "epoch", *leaf_cols, "n_tokens", "tokens_used"
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return each document's findings, with counts by kind and a hash of basic-rule findings.

    Reuse the same `ledger_dir` across runs to scan incrementally.
    """
    versions_df = table(spark, data_dir, "documents").select("doc_id", "text")
    scanned_df = secret_scan.scan_history(
        versions_df, ledger_dir or new_scratch_path(spark)
    )
    findings_df = scanned_df.select("location.doc_id", col("findings").alias("spans"))
    return _summarize_spans(
        findings_df, [rule.kind for rule in secret_scan.BASIC_RULES]
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and read back a summary of each record.

    Size and digest are computed from the payload for responses and read from headers for revisits.
    """
    archive_dir = new_scratch_path(spark)
    warc.write_archives(table(spark, data_dir, "pages"), archive_dir)

    def summarize_records(record_type: str, size: Column, digest: Column) -> DataFrame:
        records_df = warc.read_archives(
            spark, archive_dir, col("record_type") == record_type
        )
        return records_df.select(
            col("headers")[warc.PAGE_ID.lower()].cast("long").alias("page_id"),
            size.cast("long").alias("payload_bytes"),
            digest.alias("payload_digest"),
            "record_type",
            col("headers")[warc.REFERS_TO_PAGE_ID.lower()]
            .cast("long")
            .alias("refers_to"),
        )

    responses_df = summarize_records(
        "response", length("payload"), sha2("payload", 256)
    )
    declared_size = col("http_headers")["content-length"]
    declared_digest = substring_index("payload_digest", ":", -1)
    return responses_df.unionByName(
        summarize_records("revisit", declared_size, declared_digest)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five metrics per document, plus flags for failing a basic rule and passing all rules."""
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = quality.evaluate_quality(
        table(spark, data_dir, "documents"), report=metric_names
    )
    metrics = TextMetrics(lit(None), {name: col(name) for name in metric_names})
    base_failed = reduce(or_, (rule.rejects(metrics) for rule in quality.BASIC_RULES))
    return quality_df.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def is_held_out() -> Column:
    """Return whether a doc_id is in the 25% held-out test split."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on `docs`, excluding the held-out labels."""
    labels_df = table(docs.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity(docs, labels_df.filter(~is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's held-out flag, toxicity score, predicted label and toxic spans."""
    docs = table(spark, data_dir, "documents")
    spans = transform("spans", lambda span: concat_ws(":", span["start"], span["end"]))
    return toxicity.score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        array_join(spans, ",").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched item count and highest-coverage item."""
    docs = table(spark, data_dir, "documents")
    overlaps_df = find_benchmark_overlaps(docs, table(spark, data_dir, "benchmark"))
    overlap_stats_df = overlaps_df.groupBy("doc_id").agg(
        expr("count(DISTINCT struct(item_id)) AS n_items"),
        expr("max(coverage) AS coverage"),
        expr("min_by(item_id, struct(-coverage, item_id)) AS item_id"),
    )
    return lookup_join(docs.select("doc_id"), overlap_stats_df, ["doc_id"]).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(coverage, 0) AS coverage",
        "item_id",
    )


def _summarize_spans(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Count and hash the spans of `base_kinds`, and serialize all spans as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )
