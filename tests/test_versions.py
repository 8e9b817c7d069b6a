"""Tests for writing, reading and comparing versions of the curated tables."""

from datetime import date, datetime, timezone

import pytest

from lastro import schemas
from lastro.plans import versions
from tests.support import make_funds_df, make_raw_lines_df, values

DECEMBER = date(2024, 12, 1)
JANUARY = date(2025, 1, 1)


def test_compare_versions_reports_added_removed_and_restated_rows(spark, tmp_path):
    def make_record(file_month: int, landed_at: str, quote_date: str, nav: str) -> dict:
        return {
            "file_name": f"inf_diario_fi_{file_month}.zip",
            "landed_at": datetime.fromisoformat(landed_at).replace(tzinfo=timezone.utc),
            **dict(
                cnpj_fundo="1", dt_comptc=quote_date, vl_quota=nav, vl_patrim_liq="0"
            ),
        }

    raw_df = make_raw_lines_df(
        spark,
        schemas.DAILY_LINES,
        make_record(202411, "2024-11-30 10:00", "2024-11-01", "1"),
        make_record(202412, "2024-12-01 23:59:59", "2024-11-02", "1"),
        make_record(202412, "2024-12-02 00:00", "2024-11-02", "3"),
        make_record(202412, "2024-12-01 10:00", "2024-11-03", "1"),
        make_record(202412, "2024-12-20 10:00", "2024-11-03", "1.000000001"),
        make_record(202412, "2024-12-20 10:00", "2024-11-04", "5"),
    )
    inputs = (
        raw_df,
        make_raw_lines_df(spark, schemas.EXCHANGE_ROWS),
        make_funds_df(spark, "1"),
    )
    for run_date in (DECEMBER, JANUARY):
        versions.write_version(*inputs, run_date, str(tmp_path), months=2)
    old_df, new_df = (
        versions.read_version(spark, str(tmp_path), day) for day in (DECEMBER, JANUARY)
    )

    changes_df = versions.compare_versions(old_df, new_df).filter(
        "table_name LIKE '%gestora'"
    )
    assert values(
        changes_df, "data_cotacao", "segment", "change_kind", "old_nav", "new_nav"
    ) == [
        ("2024-11-01", None, "removed", 1, None),
        ("2024-11-02", None, "restated", 1, 2),
        ("2024-11-04", None, "added", None, 5),
    ]
    assert versions.compare_versions(new_df, new_df).isEmpty()
    with pytest.raises(FileNotFoundError, match="no complete version"):
        versions.read_version(spark, str(tmp_path), date(2020, 1, 1))
