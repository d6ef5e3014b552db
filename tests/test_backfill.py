"""Tests that an interrupted or repeated daily summary backfill counts every row exactly once."""

import pytest

from clickloom.jobs.reporting import DailyFileSummary
from clickloom.operators.reports import build_daily_file_summary
from clickloom.sources import files
from tests.support import assert_rows


def make_logs(spark, first_id):
    """Build two log rows for each of 30 IDs, with every date present in every backfill batch."""
    return spark.range(60).selectExpr(
        f"{first_id} + id div 2 AS id",
        "TIMESTAMP_NTZ '2024-03-01' + id % 3 * INTERVAL 1 DAY AS request_time",
        "concat(id % 4, '.html') AS requested_file",
        "if(id % 5 = 0, 404, 200) AS status_code",
        "id % 7 = 0 AS is_banned",
    )


@pytest.mark.parametrize("first_id", [-100, 2**62])
def test_interrupted_backfill_resumes_with_different_batch_boundaries(
    spark, tmp_path, monkeypatch, first_id
):
    def fail_after_first_commit(*args):
        if commits:
            raise OSError("stopped")
        commits.append(create_text(*args))

    logs_df = make_logs(spark, first_id)
    commits = []
    create_text = files.create_text
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "create_text", fail_after_first_commit)
        DailyFileSummary(spark, str(tmp_path)).backfill(logs_df, loads=4)

    summary = DailyFileSummary(spark, str(tmp_path))
    assert 0 < sum(row.requests for row in summary.read().collect()) < 60
    summary.backfill(logs_df, loads=2)
    assert_rows(summary.read(), build_daily_file_summary(logs_df).collect())

    versions = set(tmp_path.iterdir())
    summary.backfill(logs_df)
    assert set(tmp_path.iterdir()) == versions
