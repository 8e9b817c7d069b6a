"""Tests for the dashboard's time series, portfolio views and search."""

import unicodedata
from datetime import date

from lastro.functions.dates import DateRange
from lastro.operators import dashboard, portfolio, series
from lastro.queries import fund_pages
from tests import odd_tables
from tests.support import (
    make_funds_df,
    make_holders_df,
    make_holdings_df,
    make_quotes_df,
    values,
)

JAN = "2024-01-31"
FEB = "2024-02-29"
MAR = "2024-03-31"


def test_returns_ignore_calendar_gaps_and_order_same_day_quotes(spark):
    quotes_df = make_quotes_df(
        spark,
        ("1", MAR, 1.21, 10, 7, "CVM"),
        ("1", MAR, 1.1, 10, None, "B3"),
        ("1", JAN, 1.0, 10, 5, "CVM"),
        ("2", FEB, 3.0, 10, 1, "CVM"),
    )
    returns_df = series.compute_daily_returns(quotes_df)
    assert values(returns_df, "cnpj", "seq", "numero_cotistas", "retorno_pct") == [
        ("1", 1, 5, 0),
        ("1", 2, 0, 10),
        ("1", 3, 7, 10),
        ("2", 1, 1, 0),
    ]


def test_returns_use_unrounded_navs(spark):
    quotes_df = make_quotes_df(spark, ("1", JAN, 1e-7, 1), ("1", FEB, 3e-7, 1))
    assert values(
        series.compute_daily_returns(quotes_df), "valor_cota", "retorno_pct"
    ) == [(0, 0), (0, 200)]


def test_nulls_are_zero_filled_in_series_but_preserved_in_latest_row(spark):
    holders_df = make_holders_df(spark, ("1", JAN, 5, 10.126), ("1", FEB, 0, None))
    monthly_df = series.build_holders_series(holders_df)
    assert values(monthly_df, "seq", "patrimonio_liquido") == [(1, 10.13), (2, 0)]
    assert values(series.get_latest_holders(holders_df)) == [("1", FEB, 0, None)]


def test_top_holdings_percentages_use_full_portfolio_total(spark):
    tied_rows = [("1", FEB, "T", "E", f"X{i:02d}", 5) for i in range(12)]
    top_df = portfolio.get_top_holdings(
        make_holdings_df(spark, *tied_rows, ("1", JAN, "T", "E", "OLD", 99))
    )
    expected = [(i + 1, f"X{i:02d}", 8.33, 60) for i in range(10)]
    assert values(top_df, "rank_no", "isin", "percentual", "total") == expected


def test_date_without_portfolio_falls_back_to_latest(spark):
    filing_keys = [("1", JAN), ("1", MAR), ("2", FEB), ("2", MAR)]
    holdings_df = make_holdings_df(
        spark, *((*key, "T", "E", "X", 5) for key in filing_keys)
    )
    result_df = portfolio.get_holdings_on_date(holdings_df, date(2024, 2, 29))
    assert values(result_df, "cnpj", "data_referencia", "is_fallback") == [
        ("1", MAR, True),
        ("2", FEB, False),
    ]


def test_type_shares_are_zero_when_total_rounds_to_zero(spark):
    shares_df = portfolio.compute_share_by_type(
        make_holdings_df(spark, ("1", JAN, "T", "E", "X", 0.004))
    )
    assert values(shares_df, "valor_mercado", "percentual") == [(0, 0)]


def test_timeline_includes_only_dates_and_asset_types_in_period(spark):
    positions = [
        (JAN, "Old", 1),
        (FEB, "", 1),
        (FEB, "Não classificado", 3),
        (MAR, "New", 1),
    ]
    holdings_df = make_holdings_df(
        spark,
        *(("1", day, asset_type, "E", "X", v) for day, asset_type, v in positions),
    )
    period = DateRange(start=date(2024, 2, 29))
    assert values(
        portfolio.build_allocation_timeline(
            portfolio.compute_share_by_type(holdings_df), period
        )
    ) == [
        ("1", FEB, "New", 0),
        ("1", FEB, "Não classificado", 100),
        ("1", MAR, "New", 100),
        ("1", MAR, "Não classificado", 0),
    ]


def test_top_assets_and_other_bucket_preserve_total_per_date(spark):
    january_rows = [("1", JAN, "T", "E", f"X{i}", 10) for i in range(10)]
    february_rows = [("1", FEB, "T", "A", "X9", 10), ("1", FEB, "U", "A", "X9", 10)]
    history_df = portfolio.get_top_assets_with_other(
        make_holdings_df(spark, *january_rows, *february_rows)
    )
    assert history_df.count() == 9 * 2
    assert values(history_df.filter("series_no IN (1, 9)")) == [
        ("1", 1, JAN, "X9", "E (X9)", 10),
        ("1", 1, FEB, "X9", "E (X9)", 100),
        ("1", 9, JAN, None, "Outros", 20),
        ("1", 9, FEB, None, "Outros", 0),
    ]


def test_assets_without_isin_are_keyed_by_issuer(spark):
    holdings_df = make_holdings_df(
        spark, ("1", JAN, "T", "A", None, 3), ("1", JAN, "T", None, None, 1)
    )
    history_df = portfolio.get_top_assets_with_other(
        holdings_df, DateRange(end=date(2020, 1, 1))
    )
    assert values(history_df, "label", "percentual") == [("A", 75), ("Sem emissor", 25)]


def test_search_ignores_case_accents_and_unicode_form(spark):
    decomposed = unicodedata.normalize("NFD", "AÇÕES")
    names = {"01": "Fundo Ações", "02": decomposed, "30": None, "4": "Søren"}
    funds_df = make_funds_df(
        spark, *({"cnpj": cnpj, "nome": name} for cnpj, name in names.items())
    )
    matches_df = dashboard.search_funds(
        funds_df, [" acões ", "3", "zzz", "0.1", "soren", "%"]
    )
    assert values(matches_df, "search_no", "cnpj") == [(1, "01"), (1, "02"), (2, "30")]
    assert dashboard.search_funds(funds_df, ["  "]).count() == len(names)


def test_summary_prefers_monthly_holder_count_even_when_zero(spark):
    funds_df = make_funds_df(
        spark, {"cnpj": "1", "nome": "Um", "gestora": "G"}, "2", "3"
    )
    quotes_df = make_quotes_df(
        spark, ("1", JAN, 1.005, -1234.5, 9), ("2", JAN, 1, 1, 1200)
    )
    summaries_df = dashboard.build_fund_summaries(
        funds_df, quotes_df, make_holders_df(spark, ("1", JAN, 0))
    )
    assert values(summaries_df) == [
        ("1", "Um", "1 · - · G", JAN, "R$\xa01,01", "-R$\xa01.234,50", "0"),
        ("2", "2", "2 · - · -", JAN, "R$\xa01,00", "R$\xa01,00", "1.200"),
        ("3", "3", "3 · - · -", "-", "-", "-", "-"),
    ]


def test_lookup_of_unregistered_fund_returns_no_rows(spark, odd_market):
    assert fund_pages.lookup_fund(spark, odd_market, odd_tables.FUND_IDS[7]).isEmpty()
