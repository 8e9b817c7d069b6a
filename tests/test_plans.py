"""Check the physical plan properties that keep queries efficient on large tables."""

import re
from datetime import date

import pytest

from lastro import schemas
from lastro.functions.dates import MonthWindow
from lastro.plans.history import History
from lastro.plans.star_schema import make_parquet_line_source
from lastro.queries import audits, landed_files, performance, portfolios, segments
from lastro.sources.tables import read_table
from tests.support import get_executed_plan, values


@pytest.fixture(autouse=True)
def whole_plan_text(configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})


def find_table_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}." in line
    ]


def get_scanned_columns(scan: str) -> set[str]:
    return set(re.findall(r"(\w+):", scan.rpartition("ReadSchema: struct<")[2]))


@pytest.mark.parametrize(
    "query, table",
    [
        (segments.segment_scorecards, schemas.DAILY_LINES),
        (performance.fund_category_beta, schemas.DAILY_LINES),
        (portfolios.allocation_share_by_asset, schemas.PORTFOLIO_LINES),
        (portfolios.allocation_timeline, schemas.PORTFOLIO_LINES),
        (portfolios.top_holdings, schemas.PORTFOLIO_LINES),
    ],
)
def test_line_tables_are_scanned_once_without_python_udfs_or_forced_broadcasts(
    spark, odd_market, configure, query, table
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(query(spark, odd_market))
    assert len(find_table_scans(plan, table)) == 1
    assert not re.search("Broadcast|Cartesian|Python|Arrow", plan)


def test_columns_are_pruned_and_parsed_once(spark, odd_market):
    plan = get_executed_plan(segments.curated_by_category(spark, odd_market))
    (scan,) = find_table_scans(plan, schemas.DAILY_LINES)
    expected_columns = {
        "cnpj_fundo_classe",
        "cnpj_fundo",
        "dt_comptc",
        "vl_quota",
        "vl_patrim_liq",
    }
    assert get_scanned_columns(scan) == expected_columns
    assert plan.count("try_cast(vl_quota") == plan.count("try_cast(dt_comptc") == 1
    assert len(re.findall(r"cnpj_fundo#\d+\), \), \\D", plan)) == 1


def test_manifest_does_not_read_file_contents(spark, odd_market):
    plan = get_executed_plan(landed_files.scan_landing_manifest(spark, odd_market))
    assert find_table_scans(plan, schemas.LANDED_FILES) and "file_bytes" not in plan


def test_month_window_prunes_file_name_partitions(spark, odd_market, tmp_path):
    lines = read_table(spark, odd_market, schemas.DAILY_LINES)
    lines.write.parquet(str(tmp_path / "inf_diario.parquet"), partitionBy="file_name")
    july = MonthWindow.ending(date(2024, 7, 1), 1)
    (filtered_df,) = make_parquet_line_source(spark, str(tmp_path))(
        [schemas.DAILY_LINES], july
    ).values()
    assert set(values(filtered_df, "file_name")) == {"inf_diario_fi_202407.zip"}
    assert re.search(r"PartitionFilters: \[[^]]*202407", get_executed_plan(filtered_df))


def test_fund_filter_is_pushed_down_to_materialized_facts(spark, odd_market):
    fund_facts = History(spark, odd_market).dashboard_facts.stored().of_fund("123")
    assert "EqualTo(cnpj,123)" in get_executed_plan(fund_facts.holdings)


def test_month_window_is_pushed_down_to_unpartitioned_scan(spark, odd_market):
    july = MonthWindow.ending(date(2024, 7, 1), 1)
    (filtered_df,) = make_parquet_line_source(spark, odd_market)(
        [schemas.DAILY_LINES], july
    ).values()
    assert re.search(
        r"PushedFilters: \[[^]]*file_name,202407", get_executed_plan(filtered_df)
    )


@pytest.mark.parametrize(
    "query", [segments.curated_by_category, segments.enrich_quotes]
)
def test_each_quote_source_is_shuffled_by_fund_once(
    spark, odd_market, configure, query
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(query(spark, odd_market))
    # Expect one join in each branch of the union: daily filings and exchange quotes.
    above_union, _, below_union = plan.partition("Union")
    assert (above_union.count("Join"), below_union.count("Join")) == (0, 2)
    assert len(find_table_scans(plan, schemas.REGISTRY)) == 1


def test_top_assets_gap_filling_uses_one_shuffle(spark, odd_market, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(portfolios.top_assets_with_other(spark, odd_market))
    # A single join maps each position to its series. Points are then summed and collected by fund.
    assert (plan.count("Join"), plan.partition("Join")[0].count("Exchange")) == (1, 2)


def test_net_asset_reconciliation_does_not_broadcast_per_fund_data(spark, odd_market):
    plan = get_executed_plan(audits.reconcile_net_assets(spark, odd_market))
    (join_keys,) = re.findall(r"BroadcastHashJoin \[(.*?)\]", plan)
    assert re.fullmatch(r"data_cotacao#\d+", join_keys)
