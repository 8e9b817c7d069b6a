"""Tests for cleaning rules, fact and dimension tables, and monthly source selection."""

from datetime import date

import pytest

from lastro import schemas
from lastro.functions.dates import MonthWindow
from lastro.functions.numbers import parse_locale_number
from lastro.operators import conform, curated, dimensions, facts, monthly_source
from lastro.plans import ingest
from lastro.plans.history import History
from lastro.plans.star_schema import (
    RunSettings,
    build_star_schema,
    make_parquet_line_source,
)
from lastro.queries import staging
from lastro.sources.tables import read_table
from tests import odd_tables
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

DAY = "2024-01-31"
FILING = {"cnpj_fundo": "1", "dt_comptc": DAY}


def test_newer_id_column_takes_precedence_when_populated(spark):
    raw_df = make_raw_lines_df(
        spark,
        schemas.DAILY_LINES,
        *(
            {"cnpj_fundo_classe": class_id, "cnpj_fundo": "2"}
            for class_id in ("1", "", None, "n/d")
        ),
    )
    assert values(conform.daily_filings(raw_df), "cnpj") == ["", "1", "2", "2"]


def test_daily_filings_accept_decimal_commas_only_with_locale_parser(spark):
    raw_df = make_raw_lines_df(
        spark, schemas.DAILY_LINES, {**FILING, "vl_quota": "1,5", "nr_cotst": "5.7"}
    )
    assert values(conform.daily_filings(raw_df), "valor_cota", "numero_cotistas") == [
        (None, 5)
    ]
    assert values(
        conform.daily_filings(raw_df, number=parse_locale_number), "valor_cota"
    ) == [1.5]


def test_holder_count_sums_all_bucket_columns_and_rounds_half_to_even(spark):
    schema = (
        "cnpj_fundo string, nr_cotst_a string, nr_cotst_new string, nr_cotst_c string, "
    )
    schema += "pr_pl_cotst_maior string, cnpj_fundo_classe string, dt_comptc string"
    raw_df = table(spark, schema, ("1", "1", "1,5", "x", "99"), ("2", "3.5"), ("3",))
    assert values(
        conform.conform_holder_profiles(raw_df), "cnpj", "numero_cotistas"
    ) == [
        ("1", 2),
        ("2", 4),
        ("3", 0),
    ]


def test_registry_keeps_first_entry_per_id_and_reports_issues(spark, tmp_path, caplog):
    entries = [
        (9, "00111222000133", "late"),
        (2, "00.111.222/0001-33", "early"),
        (3, "-", "no id"),
    ]
    entries += [(4, None, "no id"), (5, "12.3", "short")]
    registry_df = make_raw_lines_df(
        spark,
        schemas.REGISTRY,
        *(dict(zip(("entry_no", "cnpj", "nome"), e)) for e in entries),
    )
    funds_df = ingest.ingest_registry(registry_df, str(tmp_path))
    assert values(funds_df, "cnpj", "nome") == [
        ("00111222000133", "early"),
        ("123", "short"),
    ]
    report_df = spark.read.parquet(str(tmp_path / "reports/registry"))
    assert values(report_df, "entry_no", "reason", "rejected") == [
        (3, "no_id", True),
        (4, "no_id", True),
        (5, "malformed_id", False),
        (9, "duplicate_id", True),
    ]
    assert "14 digits" in caplog.text


def test_segment_dimension_is_sorted_and_deduplicated_by_exact_match(spark):
    managers = ["b", "B", "b ", "-", "", None, "b"]
    funds_df = make_funds_df(
        spark, *({"cnpj": str(i), "gestora": m} for i, m in enumerate(managers))
    )
    rows = dimensions.build_segment_dimension(funds_df, "gestora").collect()
    assert [row.gestora for row in rows] == ["-", "B", "b", "b "]


def test_valid_quote_may_have_negative_net_assets(spark):
    quotes_df = make_quotes_df(
        spark,
        ("1", DAY, 0, 1),
        ("2", DAY, 1, None),
        ("3", DAY, 1, -5),
        ("4", None, 1, 1),
    )
    assert values(facts.filter_valid_quotes(quotes_df), "cnpj") == ["3"]


def test_watchlist_filters_filings_but_not_exchange_rows(spark):
    filings_df = make_quotes_df(
        spark, ("1", DAY, 1, 1), ("1", DAY, 1, 1), ("2", DAY, 1, 1)
    )
    exchange_df = make_quotes_df(spark, ("", DAY, 1, 1), ("3", DAY, 1, 1))

    def get_fact_cnpjs(funds_df):
        return values(facts.daily_fact(filings_df, exchange_df, funds_df), "cnpj")

    assert get_fact_cnpjs(make_funds_df(spark, "1", "1.")) == ["", "1", "1", "3"]
    assert get_fact_cnpjs(make_funds_df(spark)) == ["", "3"]
    assert get_fact_cnpjs(None) == ["", "1", "1", "2", "3"]


def test_later_invalid_row_does_not_overwrite_current_quote(spark):
    filings_df = make_quotes_df(
        spark,
        ("1", DAY, 1, 10, 5, "CVM", 1, 99),
        ("1", DAY, 2, 20, 6, "CVM", 2, None),
        ("1", DAY, 0, 30, 7, "CVM", 3, 77),
    )
    current_df = facts.current_quotes(filings_df)
    assert values(current_df, "line_id", "valor_cota", "captacoes", "versions") == [
        (2, 2, None, 2)
    ]


def test_holdings_exclude_short_positions_and_are_summed_per_archive(spark):
    lots = [("1", DAY, "", "A", "X", value, "first") for value in (100, 50, -30)]
    holdings_df = make_holdings_df(
        spark,
        *lots,
        ("1", DAY, "", "A", "X", 7, "second"),
        ("1", DAY, "", "A", None, 9, "first"),
    )
    assert values(facts.holdings_fact(holdings_df, None), "valor_mercado") == [7, 150]
    with_undescribed_df = facts.holdings_fact(holdings_df, None, keep_undescribed=True)
    assert values(with_undescribed_df, "valor_mercado") == [7, 9, 150]


def test_holder_counts_are_left_joined_to_net_assets_per_archive(spark):
    profiles_df = make_holders_df(
        spark, ("1", DAY, 3), ("1", DAY, 4), ("1", "2024-02-28", 0)
    )
    net_asset_rows = [("1", DAY, None, 10, "a"), ("1", DAY, None, 20, "b")]
    net_asset_rows += [("1", "2024-02-29", None, 5, "b")]
    fact_df = facts.holders_fact(
        profiles_df, make_holders_df(spark, *net_asset_rows), None
    )
    assert values(fact_df, "numero_cotistas", "patrimonio_liquido") == [
        (0, None),
        (7, 10),
        (7, 20),
    ]


def test_holders_fall_back_to_net_assets_when_no_registered_fund_has_profile(spark):
    profiles_df = make_holders_df(spark, ("2", DAY, 3))
    net_assets_df = make_holders_df(
        spark, ("1", DAY, None, 10, "a"), ("2", DAY, None, 20, "a")
    )
    fact_df = facts.holders_fact(profiles_df, net_assets_df, make_funds_df(spark, "1"))
    assert values(fact_df) == [("1", DAY, 0, 10, "CVM")]


def test_curated_tables_include_duplicates_and_group_unregistered_funds_under_null(
    spark,
):
    quotes_df = make_quotes_df(
        spark,
        ("1", DAY, 1.0, 100),
        ("1", DAY, 1.2, 120),
        ("2", DAY, 1.5, 200),
        ("3", DAY, 4, None),
    )
    funds_df = make_funds_df(
        spark, {"cnpj": "1", "categoria_cvm": "A"}, {"cnpj": "2", "categoria_cvm": ""}
    )
    tables = curated.split_curated_tables(
        curated.aggregate_daily_segments(quotes_df, funds_df)
    )
    category_df = tables["curated_cotas_por_categoria"]
    measures = ["valor_cota", "patrimonio_liquido"]
    assert category_df.columns == ["data_cotacao", "categoria_cvm", *measures]
    assert values(category_df) == [
        (DAY, None, 4, 0),
        (DAY, "", 1.5, 200),
        (DAY, "A", 1.1, 220),
    ]


def make_position(month: str, fund: str = "1") -> dict:
    asset_fields = {
        "tp_ativo": "T",
        "emissor": "E",
        "cd_isin": month,
        "cod_isin": month,
    }
    filing_fields = {
        "cnpj_fundo": fund,
        "file_name": f"f_{month}.zip",
        "vl_merc_pos_final": "5",
    }
    return FILING | asset_fields | filing_fields


@pytest.mark.parametrize(
    "primary, fallback, source, skip, codes",
    [
        (
            [make_position("202411"), make_position("202409")],
            [make_position("202409")],
            "primary",
            0,
            ["202411"],
        ),
        (
            [make_position("202411", fund="9")],
            [make_position("202409")],
            "primary",
            0,
            [],
        ),
        (
            [make_position("202409")],
            [make_position("202409"), make_position("202406")],
            "fallback",
            3,
            ["202409"],
        ),
        (
            [],
            [
                make_position("202409", fund="9"),
                make_position("202405"),
                make_position("202404"),
            ],
            "fallback",
            5,
            ["202405"],
        ),
        ([], [make_position("202410"), make_position("202403")], "none", None, []),
    ],
)
def test_run_selects_first_source_with_data(
    spark, tmp_path, caplog, primary, fallback, source, skip, codes
):
    input_dir = odd_tables.write_tables(
        tmp_path,
        fund_registry=[{"entry_no": 1, "cnpj": "1"}],
        inf_mensal_carteira=primary,
        cda_blc=fallback,
    )
    settings = RunSettings(date(2024, 12, 20), months=3)
    registry_df = read_table(spark, input_dir, schemas.REGISTRY)
    star = build_star_schema(
        make_parquet_line_source(spark, input_dir), registry_df, settings
    )
    assert values(star.holdings, "isin") == codes
    assert star.holdings.columns == [
        *schemas.PORTFOLIO_KEY,
        *schemas.ASSET_KEY,
        "valor_mercado",
        "quantidade",
        "fonte",
    ]
    assert ("No monthly source" in caplog.text) == (source == monthly_source.NO_SOURCE)

    calendar_df = staging.first_available_source(
        spark, input_dir, MonthWindow.ending(settings.run_date, 1), 3
    )
    assert values(calendar_df, "source", "skipped_months") == [(source, skip)]


def test_empty_inputs_produce_seven_empty_tables(spark, tmp_path):
    totals_df = staging.build_star_schema(spark, odd_tables.write_tables(tmp_path))
    assert values(totals_df, "row_count", "funds", "first_date", "amount") == [
        *[(0, None, None, None)] * 4,
        *[(0, 0, None, 0)] * 3,
    ]


def test_star_schema_can_be_queried_in_sql(spark, odd_market):
    registry_df = read_table(spark, odd_market, schemas.REGISTRY)
    star = build_star_schema(
        make_parquet_line_source(spark, odd_market), registry_df, staging.MONTHLY_RUN
    )
    star.register_views()
    unmatched_df = spark.sql(
        "SELECT fonte FROM fato_cota_diaria ANTI JOIN dim_fundo USING (cnpj)"
    )
    assert set(values(unmatched_df, "fonte")) == {schemas.EXCHANGE}


def test_watchlists_share_materialized_facts_and_are_filtered_independently(
    spark, odd_market
):
    history = History(spark, odd_market)
    watchlists = history.funds, history.funds.orderBy("cnpj").limit(2)
    full_star, subset_star = history.stored_dashboard_facts(*watchlists)
    for funds_df, star in zip(watchlists, (full_star, subset_star)):
        baseline = History(spark, odd_market)
        baseline.funds = funds_df
        for name, expected_df in vars(baseline.dashboard_facts).items():
            assert_same_rows(getattr(star, name), expected_df)
    assert set(full_star.quotes.inputFiles()) & set(subset_star.quotes.inputFiles())
    assert set(full_star.holdings.inputFiles()) & set(subset_star.holdings.inputFiles())
