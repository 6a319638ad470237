"""Incrementally scan every version of every file for secrets, deduplicating by content.

Each text is a *blob*, addressed by its SHA-256. A ledger records the rule versions each blob has
been scanned with, and their findings. A run scans only the missing (blob, rule version) pairs,
appends the results, and joins the findings back to all paths that contain the blob.

The ledger stores offsets, never the secrets. Each row is valid independently, so partial or
concurrent runs leave it usable. The scan uses only the DataFrame API.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    flatten,
    inline,
    length,
    lit,
    regexp_extract,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from marketflow.llm.expressions import find_matches
from marketflow.llm.tasks import materialize, text_or_empty
from marketflow.operators.joins import lookup_join
from marketflow.sources.files import HadoopFileSystem

LEDGER_SCHEMA = """blob_id binary, scanned array<string>,
    findings array<struct<rule_version: string, start: int, end: int>>"""


@dataclass(frozen=True)
class SecretRule:
    """Report matches of `pattern` whose capture group `group` has at least `min_length` characters.

    `marker` is a substring of every match, used as a prefilter to skip blobs that cannot match.
    """

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0
    marker: str | None = None

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        definition = repr((self.pattern, self.min_length, self.group, self.marker))
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"


BASIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)"""
        r"""["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}", marker="AKIA"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
RULES = (
    *BASIC_RULES,
    SecretRule(
        "private_key",
        "-----BEGIN (?:[A-Z]{2,10} )?PRIVATE KEY(?: BLOCK)?-----",
        marker="-BEGIN",
    ),
    SecretRule(
        "web_token",
        r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}+",
        marker=".eyJ",
    ),
    SecretRule("url_password", r"(?<=://)[^\s:/@]++:[^\s/@]{6,}+(?=@)", marker="://"),
    SecretRule("bearer_token", r"\bBearer\x20[\w.~+/-]{20,}+=*+", marker="Bearer "),
)


def scan_history(
    versions_df: DataFrame, ledger_dir: str, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Eagerly update the ledger and return the findings for every row of `versions_df`.

    `versions_df` has a `text` column and any number of location columns, such as path and commit.
    Each output row has location (those columns nested in a struct to avoid name collisions, or null
    if there are none), blob_id and findings. A finding has kind, start and end (code points, end
    exclusive). Findings are sorted by start and then in the order of `rules`.

    Null text is treated as the empty blob. Null and duplicate locations are returned unchanged.
    Findings from other rule versions remain in the ledger but are not returned.
    """
    spark = versions_df.sparkSession
    locations_df = versions_df.drop("text")
    blobs_df = versions_df.select(
        (
            struct(locations_df["*"])
            if locations_df.columns
            else lit(None).cast("string")
        ).alias("location"),
        unhex(sha2(text_or_empty(), 256)).alias("blob_id"),
        text_or_empty().alias("text"),
    ).withColumn("location_key", xxhash64(col("location").cast("string")))
    paths_df = materialize(blobs_df.drop("text"))
    rule_versions = lit([rule.version for rule in rules]).cast("array<string>")

    # Read each blob's text from one location, so its duplicates are not shuffled to a single task.
    unscanned_df = materialize(
        _find_unscanned_blobs(paths_df, read_ledger(spark, ledger_dir), rule_versions)
    )
    if not unscanned_df.isEmpty():
        matches = concat(*(_find_rule_matches(rule) for rule in rules))
        entries_df = blobs_df.join(unscanned_df, ["blob_id", "location_key"]).select(
            "blob_id", col("missing").alias("scanned"), matches.alias("findings")
        )
        entries_df.write.parquet(ledger_dir, mode="append")

    findings_df = _findings_per_blob(
        read_ledger(spark, ledger_dir), rule_versions, rules
    )
    return lookup_join(paths_df, findings_df, ["blob_id"]).select(
        "location", "blob_id", coalesce("findings", array()).alias("findings")
    )


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read the ledger: one row per blob and run, with the rule versions applied in that run."""
    HadoopFileSystem(spark, ledger_dir).make_folder(ledger_dir)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir)


def _find_unscanned_blobs(
    paths_df: DataFrame, ledger_df: DataFrame, rule_versions: Column
) -> DataFrame:
    """Return blob_id, location_key and missing for blobs not yet scanned by every current rule."""
    scanned = flatten(collect_set(array_intersect("scanned", rule_versions))).alias(
        "scanned"
    )
    missing = array_except(rule_versions, coalesce("scanned", array())).alias("missing")
    return (
        paths_df.groupBy("blob_id")
        .agg(F.min("location_key").alias("location_key"))
        .join(ledger_df.groupBy("blob_id").agg(scanned), "blob_id", "left")
        .select("blob_id", "location_key", missing)
        .filter("size(missing) > 0")
    )


def _find_rule_matches(rule: SecretRule) -> Column:
    needs_scan = array_contains("missing", rule.version)
    if rule.marker:
        needs_scan &= col("text").contains(rule.marker)

    def meets_min_length(match: Column) -> Column:
        secret = regexp_extract(match["value"], rule.pattern, rule.group)
        return length(secret if rule.group else match["value"]) >= rule.min_length

    return transform(
        F.filter(find_matches(col("text"), rule.pattern, needs_scan), meets_min_length),
        lambda match: struct(
            lit(rule.version).alias("rule_version"),
            match["start"].alias("start"),
            match["end"].alias("end"),
        ),
    )


def _findings_per_blob(
    ledger_df: DataFrame, rule_versions: Column, rules: Sequence[SecretRule]
) -> DataFrame:
    def format_finding(finding: Column) -> Column:
        kinds = lit([rule.kind for rule in rules]).cast("array<string>")
        kind = element_at(kinds, finding["rank"]).alias("kind")
        return struct(
            kind, finding["start"].alias("start"), finding["end"].alias("end")
        )

    sorted_findings = sort_array(collect_set(struct("start", "rank", "end")))
    return (
        ledger_df.select("blob_id", inline("findings"))
        .withColumn(
            "rank", array_position(rule_versions, col("rule_version")).cast("int")
        )
        .filter("rank > 0")
        .groupBy("blob_id")
        .agg(transform(sorted_findings, format_finding).alias("findings"))
    )
