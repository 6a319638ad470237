"""Read WARC archives, and write web pages to them with payload deduplication."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    map_from_arrays,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    when,
)

from marketflow.llm.tasks import materialize, ship_library
from marketflow.llm.warc_source import WarcDataSource
from marketflow.operators.joins import lookup_join

PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def register_warc(spark: SparkSession) -> None:
    """Register the `warc` format and enable filter pushdown for Python data sources."""
    ship_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    # Spark resolves Python data sources via the thread's active session, which new threads lack.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)


def read_archives(
    spark: SparkSession, path: str, where: Column | str = "true", **options
) -> DataFrame:
    """Read the records at `path` that match `where`. See `warc_source` for columns and options.

    Predicates on header columns are pushed down to the scan, which skips the payloads of
    non-matching records.
    """
    register_warc(spark)
    records = spark.read.format("warc").options(takeFilters=True, **options).load(path)
    # A non-deterministic filter blocks pushdown of later filters, so the pushed filters stay fixed.
    return records.filter(where).filter(spark_partition_id() >= 0)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    **options,
) -> None:
    """Append one record per row of `pages` (page_id, url, html) to the archives in `folder`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the lowest page_id is
    written as a response record, and the rest as revisit records that reference it and have no
    payload. All other pages are written as responses.

    A null html becomes an empty payload, and a null url becomes about:blank. A row with a null
    page_id is written as a response and never referenced. Duplicate rows are all written, as
    identical records. Empty input creates an empty folder. Other columns are ignored.
    """
    register_warc(pages.sparkSession)
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long").alias("page_id"),
        coalesce(col("url").cast("string"), lit("about:blank")).alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    originals = materialize(
        hashed_pages.filter(
            col("page_id").isNotNull() & (length("payload") >= min_revisit_bytes)
        )
        .groupBy("digest")
        .agg(
            F.min(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
        .drop("copies")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = _build_records(
        lookup_join(hashed_pages, originals, ["digest"]), lit(date)
    )
    records.write.format("warc").options(**options).mode("append").save(folder)


def _build_records(pages: DataFrame, date: Column) -> DataFrame:
    original = col("original")
    is_revisit = coalesce(original["page_id"] < col("page_id"), lit(False))
    revisit_headers = {
        "WARC-Profile": lit(REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(original["page_id"], original["url"], date),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE_ID: original["page_id"].cast("string"),
    }
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page_id"), col("url"), date),
        "WARC-Date": date,
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        PAGE_ID: col("page_id").cast("string"),
        **{name: when(is_revisit, value) for name, value in revisit_headers.items()},
        "Content-Type": lit("application/http; msgtype=response"),
    }
    http_header = concat(
        lit(_HTTP_HEADER_PREFIX), length("payload").cast("string"), lit("\r\n\r\n")
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    return pages.select(
        map_from_arrays(lit(list(headers)), array(*headers.values())).alias("headers"),
        concat(http_header.cast("binary"), body).alias("block"),
    )


def _record_id(page_id: Column, url: Column, date: Column) -> Column:
    """Build a name-based UUID so that a revisit can reference a response from another task."""
    digest = sha2(concat_ws(" ", page_id, date, "digest", url), 256)
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")
