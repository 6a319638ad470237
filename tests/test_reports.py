"""Test that jobs log their summary reports by default."""

import logging
import re

import pytest

from marketflow.jobs import JOBS
from marketflow.reporting import log_table


def test_report_falls_back_to_stderr_without_log_handlers(capsys, monkeypatch):
    monkeypatch.setattr(logging.getLogger(), "handlers", [])
    log_table("Title", ["name", "n"], [("a", 10), ("longer", None)])
    assert capsys.readouterr().err == "Title\nname    n\na       10\nlonger  None\n"


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "topic_trades_to_lake",
            r"connector-exchange-trades +FINISHED +0 +[1-9]\d* +[1-9]",
        ),
        ("predict_market_result", r"baseline_error\n[1-9]\d* +0\.\d+ +0\.\d+"),
        ("predict_series_category", r"accuracy\n[1-9]\d* +[01]\.\d+"),
        ("backup_store", r"20250331_120000 +[1-9]\d+"),
    ],
)
def test_metrics_are_reported_at_default_log_level(
    spark, sample_dir, caplog, name, expected
):
    JOBS[name](spark, sample_dir)
    assert re.search(expected, caplog.text)
