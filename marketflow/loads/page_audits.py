"""Audits of the landed pages: raw records, failed pulls, rejected records and cursor chains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.endpoints import ENDPOINTS, MARKETS, SERIES, TRADES, Endpoint
from marketflow.functions.json_values import parse_json_value, variant_string
from marketflow.operators.graphs import compute_hop_counts
from marketflow.operators.joins import lookup_join
from marketflow.operators.pulls import (
    PULL_KEY,
    filter_pages_by_endpoint,
    extract_pull_records,
    record_key,
)
from marketflow.operators.records import typed_record_sql
from marketflow.schemas import TableSpec
from marketflow.session import union_all
from marketflow.sources.pages import landing_path, read_pages
from marketflow.sources.scratch import truncate_lineage
from marketflow.sources.warehouse import Warehouse

LIST_ENDPOINTS = (SERIES, MARKETS, TRADES)

STORE_REJECTS = TableSpec(
    "store_rejects",
    "Each field of a landed record that breaks a constraint of the store, with the record",
    {
        "run_id": "bigint",
        "endpoint": "string",
        "record_no": "bigint",
        "field_name": "string",
        "reason": "string",
        "record_json": "string",
    },
)


def read_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and raw JSON of every series, market and trade record in the valid pulls."""
    pages = read_pages(spark, landing_path(data_dir))

    def extract_raw_records(endpoint: Endpoint) -> DataFrame:
        records = extract_pull_records(pages, endpoint).filter("record_no IS NOT NULL")
        key = f"{record_key(endpoint)} AS record_key"
        return records.selectExpr(
            *PULL_KEY, "record_no", "page_no", key, "record AS record_json"
        )

    return union_all(map(extract_raw_records, LIST_ENDPOINTS))


def broken_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull that cannot be loaded, with its first error, so that it can be retried."""
    pages = read_pages(spark, landing_path(data_dir))

    def find_pull_errors(endpoint: Endpoint) -> DataFrame:
        # Aggregate before filtering, or predicate pushdown would duplicate the JSON parsing.
        pulls = extract_pull_records(
            pages, endpoint, read="struct(true AS seen)"
        ).groupBy(*PULL_KEY)
        return pulls.agg(F.max("fault").alias("fault")).filter("fault IS NOT NULL")

    return union_all(map(find_pull_errors, ENDPOINTS))


def find_constraint_violations(pages: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return one row per missing required field or unparsable value in each record."""
    typed_sql = typed_record_sql(endpoint.fields, "record AS record_json")
    invalid_sql = f"get(filter(array({typed_sql}), found -> found.missing || found.unreadable != ''), 0)"
    id_cols = [*PULL_KEY, "record_no"]
    return (
        extract_pull_records(pages, endpoint, invalid_sql)
        .unpivot(
            [*id_cols, "record_json"], ["missing", "unreadable"], "reason", "names"
        )
        .filter("names != ''")
        .selectExpr(
            *id_cols,
            "explode(split(names, ',')) AS field_name",
            "reason",
            "record_json",
        )
    )


def store_constraint_rejects(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the records that make a keyed load fail, and return their invalid fields."""
    pages = read_pages(spark, landing_path(data_dir))
    violations = union_all(
        find_constraint_violations(pages, endpoint) for endpoint in LIST_ENDPOINTS
    )
    quarantine = Warehouse.for_output(spark, output_dir).table(STORE_REJECTS)
    return quarantine.replace(violations).drop("record_json")


def compute_cursor_depths(pages: DataFrame) -> DataFrame:
    """Compute the minimum number of cursor hops to each successful page of a paginated endpoint."""
    document_sql = parse_json_value("body", "struct<cursor: variant>")
    edges = truncate_lineage(
        filter_pages_by_endpoint(pages, [MARKETS, TRADES])
        .filter("http_status = 200")
        .selectExpr("*", f"explode(array({document_sql})) AS document")
        .filter("document IS NOT NULL")
        .selectExpr(
            "page_id",
            *PULL_KEY,
            "page_no",
            "nullif(request_cursor, '') AS source",
            f"nullif({variant_string('document.cursor')}, '') AS target",
        )
    )
    hop_counts = compute_hop_counts(edges, PULL_KEY).withColumnRenamed("node", "source")
    return (
        lookup_join(edges, hop_counts, [*PULL_KEY, "source"])
        .selectExpr(
            "page_id", *PULL_KEY, "page_no", "int(if(source IS NULL, 0, hops)) AS hops"
        )
        .selectExpr("*", "hops <=> page_no AS in_order")
    )


def follow_cursor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse each pull's cursor chain from the start to detect missing and misnumbered pages.

    `hops` is null for an unreachable page; `in_order` indicates whether `hops` equals the page
    number.
    """
    return compute_cursor_depths(read_pages(spark, landing_path(data_dir)))
