"""Test physical plan properties that determine how the jobs scale."""

import inspect
import re

import pytest

from marketflow.endpoints import MARKETS, TAGS, TRADES
from marketflow.jobs import JOBS
from marketflow.loads.store import validate_pulls
from marketflow.sources.lake import distinct_trades
from marketflow.sources.pages import landing_path, read_pages
from marketflow.sources.topics import get_topic_folder
from marketflow.sources.warehouse import Warehouse
from marketflow.streaming.messages import filter_valid_messages, parse_messages
from tests.support import append_parquet_file, make_page, values

READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if "output_dir" not in inspect.signature(job).parameters
    and "maintenance" not in job.__module__
]


@pytest.fixture
def plan_of(configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "200",
        }
    )
    return lambda df: df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_jobs_avoid_cross_joins_python_udfs_and_unpartitioned_windows(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(JOBS[name](spark, awkward_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    assert ("InArrow" in plan) == (name == "follow_cursor_chains")
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("top_active_markets", "EqualTo(status,active)", "rules_primary"),
        ("recent_runs", "GreaterThan(started_at", "error_message"),
        ("price_calibration", "In(result, [no,yes])", "trade_id"),
        ("volume_by_category", "IsNotNull(ticker)", "rules_primary"),
        ("topic_status", "", "msg_value"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, sample_dir, plan_of, name, pushed, unread
):
    scans = "".join(
        re.findall("PushedFilters: .*", plan_of(JOBS[name](spark, sample_dir)))
    )
    assert pushed in scans and unread not in scans and "ReadSchema" in scans


def test_partial_deduplication_runs_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(distinct_trades(Warehouse(spark, sample_dir)))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)


def test_filtering_parsed_messages_does_not_reparse_json(spark, sample_dir, plan_of):
    parsed_df = parse_messages(
        get_topic_folder(spark, sample_dir).read(), MARKETS.fields
    )
    assert (
        plan_of(filter_valid_messages(parsed_df).where("volume_fp > 0")).count(
            '{"frame":'
        )
        == 1
    )


def test_validate_pulls_shuffles_pages_twice_without_shuffling_records(
    spark, sample_dir, plan_of
):
    plan = plan_of(validate_pulls(read_pages(spark, landing_path(sample_dir)), TRADES))
    record_plan, _, page_plan = plan.partition("posexplode")
    assert (record_plan.count("Exchange"), page_plan.count("Exchange")) == (0, 2)
    assert (
        len(re.findall(r'\{"frame":\S+ body#', page_plan)) == 1
    ), "a body is parsed once"


def test_repetitive_lookup_documents_are_parsed_at_default_parallelism(spark, tmp_path):
    body = {"tags_by_categories": {"Sports": ["Cup"]}}
    append_parquet_file(
        tmp_path,
        "api_pages",
        [make_page(run_id, "tags", body) for run_id in range(2000)],
    )
    records = validate_pulls(read_pages(spark, landing_path(tmp_path)), TAGS)
    partition_ids = set(
        values(records.selectExpr("spark_partition_id() AS task"), "task")
    )
    assert len(partition_ids) == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize(
    "name", ["rolling_volume_24h", "trades_with_quotes", "recent_trades"]
)
def test_building_query_triggers_no_spark_jobs(spark, sample_dir, name):
    spark.sparkContext.setJobGroup(name, "building")
    try:
        JOBS[name](spark, sample_dir)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(name)
