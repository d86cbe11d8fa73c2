"""Alert streams against the same windows over a table. The log lines are made up."""

import datetime as dt

import pytest

from eduspark.sources.tables import Tables
from eduspark.streaming import jobs


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("alert, windows", [
    (jobs.error_rate_alert, jobs.error_rate_windows), (jobs.latency_p95_alert, jobs.latency_windows),
    (jobs.restart_alert, jobs.restart_windows)])
def test_log_alert_stream_equals_batch(spark, small, alert, windows):
    found = _rows(alert(spark, small))
    assert found and found == _rows(windows(Tables(spark, small).app_logs))


def line(key, minute, status):
    time = f"2024-03-01T10:{minute:02}:00Z"
    return {"log_id": key, "received_at": dt.datetime(2024, 3, 1, 12), "pod": "p",
            "line": f"{time} INFO web.access GET /x {status} 12ms"}


def test_open_and_closed_windows_alert_under_a_watermark(spark, folder):
    base = folder(app_logs=[line(1, 1, 500), line(1, 1, 500), line(2, 2, 200), line(3, 40, 503)])
    first = (dt.datetime(2024, 3, 1, 10, 0), 2, 1, 0.5)
    last = (dt.datetime(2024, 3, 1, 10, 40), 1, 1, 1.0)
    assert _rows(jobs.error_rate_alert(spark, base)) == [first, last]
    assert _rows(jobs.error_rate_alert(spark, base, watermark="10 minutes")) == [first, last]
    assert _rows(jobs.failed_login_alert(spark, base, watermark="1 hour")) == []
