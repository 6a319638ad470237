"""Group landed response pages into pulls and extract their records.

A *pull* is the set of pages from one polling run of one endpoint. Duplicate pages are resolved by
keeping the latest copy. A paginated pull ends at the first page that has no cursor or is not full,
or at the page cap; an unpaginated pull uses only its first page. A pull *fails*, and yields no
records, if a required page is missing, was unsuccessful or does not match the expected schema.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketflow.endpoints import DEFAULT_PAGE_SIZE, MAX_PAGES, SPORTS, TAGS, Endpoint
from marketflow.functions.json_values import (
    extract_json_member,
    parse_json_value,
    variant_entries,
    variant_array,
    variant_string,
)
from marketflow.operators.keyed import last_per_key

PULL_KEY = ("run_id", "endpoint")
PULL_STATUS = "if(count(fault) > 0, 'ERROR', 'OK')"

_PAGE_ERROR_SQL = """CASE
    WHEN page_no != expected_no THEN concat('page ', expected_no, ' is missing')
    WHEN http_status IS NULL THEN concat('page ', page_no, ' got no response')
    WHEN http_status != 200 THEN concat('page ', page_no, ' has HTTP status ', http_status)
    WHEN well_formed IS NOT TRUE THEN concat('page ', page_no, ' has a malformed body')
END"""


def filter_pages_by_endpoint(
    pages: DataFrame, endpoints: Sequence[Endpoint]
) -> DataFrame:
    """Return the pages that belong to the given endpoints."""
    return pages.filter(
        pages["endpoint"].isin([endpoint.name for endpoint in endpoints])
    )


def extract_pull_records(
    pages: DataFrame, endpoint: Endpoint, read: str = "struct(record AS record)"
) -> DataFrame:
    """Extract the records from an endpoint's pulls, numbered in source order.

    `read` is a SQL expression that builds a struct from the JSON string `record`. Its fields follow
    the columns run_id, endpoint, fault, page_no and record_no. Every pull appears in the output: an
    empty or failed pull has a row with a null record_no, and `fault` holds any failure reason.

    Pages are parsed independently, so even a single pull is processed in parallel. Retries and
    excess pages are dropped first, so the page cap bounds how much of a pull reaches one task.
    """
    select_pages = _resolve_pagination if endpoint.paged else _select_first_pages
    exploded = select_pages(
        filter_pages_by_endpoint(pages, [endpoint]), endpoint, read
    ).selectExpr(
        *PULL_KEY,
        "fault",
        "page_no",
        "records_before",
        "posexplode_outer(if(fault IS NULL, records, NULL)) AS (position, entry)",
    )
    record_no = "records_before + position AS record_no"
    return exploded.selectExpr(*PULL_KEY, "fault", "page_no", record_no, "entry.*")


def record_key(endpoint: Endpoint) -> str:
    """Build SQL that extracts the ticker or trade ID of `record` as a string, or null if absent."""
    return f"string({extract_json_member('record', endpoint.message_key)})"


def _select_first_pages(pages: DataFrame, endpoint: Endpoint, read: str) -> DataFrame:
    """Select page 0 of each pull, falling back to another page to report it as missing."""
    df = last_per_key(pages, ["run_id"], ["page_no = 0", "page_id"])
    if endpoint in (TAGS, SPORTS):
        # These documents barely change between runs and compress so well that Spark would put them
        # all in one task based on size. Repartitioning by run_id alone would be optimized away.
        df = df.repartition(
            pages.sparkSession.sparkContext.defaultParallelism, *PULL_KEY
        )
    return _parse_pages(df, endpoint, read).selectExpr(
        "*", "0L AS records_before", "0 AS expected_no", f"{_PAGE_ERROR_SQL} AS fault"
    )


def _resolve_pagination(pages: DataFrame, endpoint: Endpoint, read: str) -> DataFrame:
    """Return the pages used by each successful pull, and one error page per failed pull."""
    # Out-of-range pages share one number, so deduplication leaves just one to represent the pull.
    capped_page_no = (
        f"if(page_no >= 0, least(page_no, {MAX_PAGES}), {MAX_PAGES}) AS page_no"
    )
    capped_pages = pages.selectExpr("* EXCEPT (page_no)", capped_page_no)
    latest_pages = last_per_key(capped_pages, ["run_id", "page_no"], ["page_id"])

    window = "PARTITION BY run_id ORDER BY page_no"
    is_full = f"array_size(records) >= coalesce(page_limit, {DEFAULT_PAGE_SIZE})"
    missing_page_message = "concat('page ', page_no + 1, ' is missing')"
    truncation_error = (
        f"if(continues AND next_no IS NULL, {missing_page_message}, NULL)"
    )
    last_page = (
        "if(page_fault IS NOT NULL OR NOT continues, struct(page_no, page_fault), NULL)"
    )
    return (
        _parse_pages(latest_pages, endpoint, read)
        .selectExpr(
            "*",
            f"(cursor != '' AND {is_full} AND page_no + 1 < {MAX_PAGES}) IS TRUE AS continues",
            f"row_number() OVER ({window}) - 1 AS expected_no",
            f"lead(page_no) OVER ({window}) AS next_no",
            f"sum(array_size(records)) OVER ({window}) - array_size(records) AS records_before",
        )
        .selectExpr(
            "*", f"coalesce({_PAGE_ERROR_SQL}, {truncation_error}) AS page_fault"
        )
        .selectExpr("*", f"min({last_page}) OVER (PARTITION BY run_id) AS ending")
        .filter(
            "page_no = ending.page_no OR page_no < ending.page_no AND ending.page_fault IS NULL"
        )
        .selectExpr("*", "ending.page_fault AS fault")
    )


def _parse_pages(pages: DataFrame, endpoint: Endpoint, read: str) -> DataFrame:
    """Parse each response body, adding `records`, `cursor` and a `well_formed` flag."""
    name = endpoint.collection
    if endpoint in (TAGS, SPORTS):
        flatten = _tag_records_sql if endpoint is TAGS else _sport_records_sql
        raw_type = "variant"
        raw_records = flatten(f"document.{name}")
        conditions = []
    else:
        raw_type = "array<string>"
        raw_records = _record_array_sql(name)
        conditions = [_all_objects_sql(name)]
    if endpoint.paged:
        conditions.append("(cursor IS NOT NULL OR string(document.cursor) IS NULL)")
    well_formed = " AND ".join(
        ["document IS NOT NULL", "texts IS NOT NULL", *conditions]
    )
    schema = f"struct<{name}: {raw_type}, cursor: variant>"
    document = parse_json_value("body", schema, exact_numbers=True)
    return pages.selectExpr(
        "*",
        f"{document} AS document",
        f"{raw_records} AS texts",
        f"transform(texts, record -> {read}) AS records",
        f"{variant_string('document.cursor')} AS cursor",
        f"{well_formed} AS well_formed",
    )


def _record_array_sql(name: str) -> str:
    is_null = f"string({extract_json_member('body', name)}) IS NULL"
    return f"coalesce(document.{name}, if({is_null}, array(), NULL))"


def _all_objects_sql(name: str) -> str:
    """Build SQL that checks whether every entry is a JSON object.

    Checking for a leading brace is enough unless a string in the body also starts with one.
    """
    entries = variant_array(extract_json_member("body", name))
    return f"""if(
        contains(body, '"{{'),
        forall({entries}, entry -> try_variant_get(entry, '$', 'struct<>') IS NOT NULL),
        forall(texts, entry -> startswith(entry, '{{')))"""


def _flat_map_sql(entries: str, alias: str, records: str) -> str:
    """Build SQL that flat-maps entries to records, yielding null on any JSON type mismatch."""
    return f"flatten(transform({entries}, {alias} -> {records}))"


def _tag_records_sql(categories: str) -> str:
    record = "to_json(named_struct('category', category.key, 'tag', tag))"
    pairs = f"transform({variant_array('category.value')}, tag -> {record})"
    return _flat_map_sql(variant_entries(categories), "category", pairs)


def _sport_records_sql(sports: str) -> str:
    def scope_records_sql(parent: str, competition: str) -> str:
        struct_fields = (
            f"'sport', sport.key, 'scope', scope, 'competition', {competition}"
        )
        scopes = variant_array(parent, "$.scopes")
        records = (
            f"transform({scopes}, scope -> to_json(named_struct({struct_fields})))"
        )
        return f"if({variant_entries(parent)} IS NULL, NULL, {records})"

    competitions = variant_entries("sport.value", "$.competitions")
    nested = _flat_map_sql(
        competitions, "league", scope_records_sql("league.value", "league.key")
    )
    top_level = scope_records_sql("sport.value", "''")
    return _flat_map_sql(
        variant_entries(sports), "sport", f"concat({top_level}, {nested})"
    )
