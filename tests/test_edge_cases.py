"""Test boundary conditions of reports and analytics against hand-calculated values."""

import math
from datetime import date, timedelta

import pytest

from lastro import schemas
from lastro.analytics import holders, performance, risk
from lastro.operators import curated, documents, portfolio, quality, series
from tests.support import (
    assert_same_rows,
    make_funds_df,
    make_holders_df,
    make_holdings_df,
    make_quotes_df,
    make_raw_lines_df,
    table,
    values,
)

JAN, FEB = "2024-01-31", "2024-02-29"


def day(offset: int) -> str:
    return str(date(2024, 1, 1) + timedelta(days=offset))


def make_nav_rows(fund: str, *navs: float, net_assets: float = 100) -> list[tuple]:
    return [(fund, day(offset), nav, net_assets) for offset, nav in enumerate(navs)]


def compound_returns(returns: list[float]) -> list[float]:
    return [
        math.prod(1 + r for r in returns[:count]) for count in range(len(returns) + 1)
    ]


@pytest.fixture(scope="module")
def funds(spark):
    category_a_entries = (
        {"cnpj": cnpj, "categoria_cvm": "A", "gestora": f"G{cnpj}"} for cnpj in "12"
    )
    return make_funds_df(spark, *category_a_entries, "3")


def test_reconciliation_accepts_seven_day_old_quote_and_two_percent_difference(spark):
    reported_df = make_holders_df(
        spark, *((fund, JAN, None, 100, "a") for fund in "123")
    )
    holdings_df = make_holdings_df(
        spark,
        ("1", JAN, "T", "E", "X", 102, "a"),
        ("2", JAN, "T", "E", "X", 102.01, "a"),
    )
    quotes_df = make_quotes_df(
        spark,
        ("1", "2024-01-24", 1, 98),
        ("2", "2024-01-23", 1, 100),
        ("3", "2024-02-01", 1, 100),
    )
    report_df = quality.reconcile_net_assets(
        reported_df.drop("numero_cotistas"), holdings_df, quotes_df
    )
    assert values(
        report_df, "cnpj", "portfolio_agrees", "quote_date", "daily_agrees"
    ) == [
        ("1", True, "2024-01-24", True),
        ("2", False, None, None),
        ("3", None, None, None),
    ]


def test_exchange_nav_tolerance_is_one_basis_point(spark):
    exchange_df = make_quotes_df(
        spark,
        *make_nav_rows("1", 10_001, 10_001.01, 5),
        *make_nav_rows("", 1),
        *make_nav_rows("2", 0),
    )
    reported_df = make_quotes_df(spark, *make_nav_rows("1", 10_000, 10_000))
    report_df = quality.reconcile_exchange_quotes(exchange_df, reported_df)
    assert [row[-1] for row in values(report_df)] == [
        "match",
        "mismatch",
        "exchange_only",
    ]


def test_category_index_includes_returns_of_exactly_fifty_percent(spark, funds):
    quotes_df = make_quotes_df(
        spark,
        *make_nav_rows("1", 4, 6, 3, 1),
        *make_nav_rows("2", 1, 1, 2, 2, net_assets=300),
    )
    index_df = performance.compute_category_index(
        performance.get_valid_returns(quotes_df, funds)
    )
    assert values(index_df) == [
        ("A", day(1), 2, 0.125, 112.5),
        ("A", day(2), 1, -0.5, 56.25),
        ("A", day(3), 1, 0, 56.25),
    ]


def test_beta_requires_twenty_returns(spark, funds):
    returns = [0.01, -0.01] * 10
    quotes_df = make_quotes_df(
        spark,
        *make_nav_rows("1", *compound_returns(returns)),
        *make_nav_rows("2", *compound_returns([3 * r for r in returns])),
        *make_nav_rows("3", *compound_returns(returns[:19])),
    )
    betas_df = performance.compute_category_betas(
        performance.get_valid_returns(quotes_df, funds)
    )
    assert_same_rows(betas_df, [("1", 20, 0.0, 0.5, 1.0), ("2", 20, 0.0, 1.5, 1.0)])


def test_anomaly_detection_requires_twenty_returns(spark):
    # The median return is 0 and the median absolute deviation is 0.01.
    returns = [-0.01] * 9 + [0, 0] + [0.01] * 8 + [0.2]
    quotes_df = make_quotes_df(
        spark,
        *make_nav_rows("1", *compound_returns(returns)),
        *make_nav_rows("2", *compound_returns(returns[1:])),
    )
    assert_same_rows(
        risk.quote_anomalies(quotes_df).select("cnpj", "score"), [("1", 20.0)]
    )


def test_tied_max_drawdowns_use_earliest_trough(spark):
    profiles_df = risk.compute_risk_profiles(
        make_quotes_df(spark, *make_nav_rows("1", 2, 1, 2, 1), *make_nav_rows("2", 5))
    )
    assert values(profiles_df) == [
        (
            "1",
            4,
            day(0),
            day(3),
            -0.5,
            pytest.approx(math.sqrt(0.75 * 252)),
            0.5,
            day(1),
        ),
        ("2", 1, day(0), day(0), 0, None, 0, day(0)),
    ]


def test_filing_gaps_count_only_trading_days(spark, funds):
    trading_day_rows = [("9", day(offset), 1, 1) for offset in (0, 1, 2, 5, 6, 9)]
    quotes_df = make_quotes_df(
        spark, *trading_day_rows, ("1", day(1), 1, 1), ("1", day(6), 1, 1)
    )
    assert values(quality.find_filing_gaps(quotes_df, funds)) == [
        ("1", day(2), day(5), 2, False),
        ("1", day(9), day(9), 1, True),
    ]


def test_drilldown_distinguishes_null_group_keys_from_subtotals(spark, funds):
    quotes_df = make_quotes_df(
        spark, ("1", JAN, 1, 10), ("1", JAN, 2, 10), ("3", JAN, 6, 5)
    )
    assert values(curated.build_drilldown(quotes_df, funds).drop("data_cotacao")) == [
        ("category", None, None, 1, 6, 5),
        ("category", "A", None, 1, 1.5, 20),
        ("category_manager", None, None, 1, 6, 5),
        ("category_manager", "A", "G1", 1, 1.5, 20),
        ("manager", None, None, 1, 6, 5),
        ("manager", None, "G1", 1, 1.5, 20),
        ("total", None, None, 2, 3, 25),
    ]


def test_scorecards_compare_only_with_previous_calendar_month(spark):
    schema = "table_name string, segment string, data_cotacao date, valor_cota double"
    closes = [
        (day(0), 9, 9),
        (JAN, 2, 0.004),
        (FEB, 3, 10),
        (day(60), 3, 5),
        (day(125), 1, 1),
    ]
    daily_df = table(
        spark,
        f"{schema}, patrimonio_liquido double",
        *(("t", None, *c) for c in closes),
    )
    changes = [row[-2:] for row in values(curated.build_scorecards(daily_df))]
    assert changes == [(None, None), (50, None), (0, -50), (None, None)]


def test_managers_within_half_a_cent_share_rank(spark, funds):
    amounts = {"1": 40.001, "2": 39.999, "3": 20, "9": 500}
    quotes_df = make_quotes_df(
        spark, *((fund, JAN, 1, amount) for fund, amount in amounts.items())
    )
    ranking_df = performance.rank_managers(
        performance.compute_monthly_performance(quotes_df), funds
    )
    expected = [("G1", 1, 40.001), ("G2", 1, 39.999), (None, 3, 20.0)]
    assert_same_rows(ranking_df.select("gestora", "rank_no", "share_pct"), expected)


def test_holder_mix_share_is_null_without_holders(spark, funds):
    profiles_df = make_raw_lines_df(
        spark,
        schemas.PROFILE_LINES,
        {
            "cnpj_fundo": "1",
            "dt_comptc": JAN,
            "nr_cotst_pj": "1,0",
            "nr_cotst_banco": "junk",
        },
        {"cnpj_fundo": "2", "dt_comptc": day(29), "nr_cotst_banco": "3"},
        {"cnpj_fundo": "3", "dt_comptc": JAN, "nr_cotst_pj": "0"},
    )
    mix_df = holders.compute_holder_mix(profiles_df, funds).filter("bucket = 'pj'")
    assert values(mix_df, "categoria_cvm", "holders", "share_pct") == [
        (None, 0, None),
        ("A", 1, 25),
    ]


def test_latest_portfolio_excludes_undated_positions(spark):
    positions = [(FEB, "A", 75), (FEB, "B", 25), (JAN, "C", 9)]
    dated_rows = [
        ("1", report_date, "T", "E", isin, value)
        for report_date, isin, value in positions
    ]
    holdings_df = make_holdings_df(
        spark, *dated_rows, *((fund, None, "T", "E", "D", 1) for fund in "12")
    )
    for latest_df in (
        portfolio.latest_holdings(holdings_df),
        portfolio.get_top_holdings(holdings_df),
    ):
        assert values(latest_df, "isin", "percentual", "total") == [
            ("A", 75, 100),
            ("B", 25, 100),
        ]


def test_rejected_line_reports_first_matching_reason(spark, funds):
    lines_by_reason = {
        "no_id": ("-", "junk", "junk", "junk"),
        "unregistered": ("9", "junk", "junk", "junk"),
        "bad_date": ("1", "2024-02-30", "junk", "junk"),
        "bad_nav": ("1", JAN, "1,5", "junk"),
        "nonpositive_nav": ("1", JAN, "0", "junk"),
        "bad_net_assets": ("1", JAN, "1", ""),
        "kept": ("1", JAN, "1", "-5"),
    }
    columns = "cnpj_fundo", "dt_comptc", "vl_quota", "vl_patrim_liq"
    rows = (
        dict(zip(columns, line), file_name=reason)
        for reason, line in lines_by_reason.items()
    )
    rejected_df = quality.find_rejected_daily_lines(
        make_raw_lines_df(spark, schemas.DAILY_LINES, *rows), funds
    )
    assert dict(values(rejected_df, "file_name", "reason")) == {
        r: r for r in lines_by_reason if r != "kept"
    }


def test_dropped_holdings_are_counted_under_first_failed_rule(spark, funds):
    holdings_df = make_holdings_df(
        spark,
        ("1", JAN, None, None, None, None),
        ("1", JAN, None, None, None, -2),
        ("2", JAN, "T", "E", "X", 0),
        ("1", JAN, None, None, None, 3),
        ("1", JAN, "", None, None, 4),
        ("1", JAN, "", "E", None, 5),
        ("1", JAN, "", "E", "X", 6),
    )
    assert values(
        quality.summarize_holdings_outcomes(holdings_df, funds).drop("file_name")
    ) == [
        ("bad_value", 1, 1, 0),
        ("kept", 1, 1, 6),
        ("no_code", 1, 1, 5),
        ("no_issuer", 1, 1, 4),
        ("no_type", 1, 1, 3),
        ("nonpositive_value", 2, 2, -2),
    ]


def test_audits_fund_ids_number_formats_and_filing_delays(spark):
    raw_lines = [
        ("00.000.000/0001-91", JAN, " 1.5"),
        ("1", JAN, "1,5"),
        ("1", FEB, " "),
    ]
    raw_lines.append((None, "?", "NaN"))
    columns = "cnpj_fundo", "dt_comptc", "vl_quota"
    rows = (dict(zip(columns, line), file_name="x_202402.zip") for line in raw_lines)
    lines_df = make_raw_lines_df(spark, schemas.DAILY_LINES, *rows)
    registry_df = make_raw_lines_df(
        spark, schemas.REGISTRY, {"cnpj": "1"}, {"cnpj": "1-"}, {"cnpj": "2"}
    )
    assert values(quality.build_fund_id_audit(registry_df, {"daily": lines_df})) == [
        ("", False, 0, 1),
        ("00000000000191", True, 0, 1),
        ("1", False, 2, 2),
        ("2", False, 1, 0),
    ]
    assert values(quality.profile_number_formats(lines_df, ["vl_quota"]))[0][2:] == (
        1,
        1,
        1,
        1,
    )
    delays_df = quality.compute_filing_delays({"daily": lines_df})
    assert_same_rows(delays_df, [("daily", 0, 1, 100 / 3), ("daily", 1, 2, 100.0)])


def test_reverted_nav_change_is_not_a_restatement(spark):
    filings = [(JAN, 2), (JAN, 9), (JAN, 2), (FEB, 2), (FEB, 3)]
    quotes_df = make_quotes_df(
        spark, *(("1", *q, 1, 0, "CVM", line_id) for line_id, q in enumerate(filings))
    )
    assert values(quality.find_restatements(quotes_df)) == [("1", FEB, 2, 2, 3, 50)]


def test_nested_series_and_coverage_across_year_boundary(spark, funds):
    quotes_df = make_quotes_df(
        spark, ("1", JAN, 4, 1), ("1", "2023-12-31", 1, 1), ("1", JAN, 2, 1)
    )
    records_df = documents.daily_records(quotes_df)
    nested_df = documents.nest_series(funds, daily=records_df)
    assert values(nested_df, "cnpj", "daily.valor_cota") == [
        ("1", [1, 2, 4]),
        ("2", []),
        ("3", []),
    ]
    yearly_df = documents.nest_series_by_year(daily=records_df)
    assert values(yearly_df, "year", "daily.retorno_pct") == [
        (2023, [0]),
        (2024, [100, 100]),
    ]
    coverage_df = series.compute_date_coverage(
        funds, {"daily": quotes_df.select(*schemas.FUND_DAY_KEY)}
    )
    assert values(coverage_df.drop("series", "dates"))[:2] == [
        ("1", 2, "2023-12-31", JAN),
        ("2", 0, None, None),
    ]
