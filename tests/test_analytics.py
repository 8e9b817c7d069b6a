"""Test graph, similarity and sketch results against brute force, plus risk metric edge cases."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import pytest

from lastro.analytics import ownership, performance, risk, similarity
from lastro.queries import fund_pages, staging
from lastro.queries import performance as performance_queries
from lastro.storage import use_materializer, scratch_space
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_funds_df,
    make_holdings_df,
    make_quotes_df,
    table,
    values,
)

JAN = "2024-01-31"
FEB = "2024-02-29"
MAR = "2024-03-31"


def make_ownership_lines_df(spark, *rows):
    schema = f"cnpj string, {ownership.HELD_FUND_COLUMN} string, valor_mercado double, "
    return table(spark, schema + "data_referencia date, tipo_ativo string", *rows)


def test_fund_families_match_connected_components(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((feeder, 999) for feeder in range(500, 700)),
        (7000, 7000),
    ]
    edges += [(rng.randrange(150), rng.randrange(150)) for _ in range(90)]
    components = {}
    for edge in edges:
        merged = set().union(*(components.get(str(node), {str(node)}) for node in edge))
        components.update(dict.fromkeys(merged, merged))

    rows = [(str(holder), f"{held}-", 1) for holder, held in edges]
    ignored_rows = [
        ("1000", "999", -1),
        ("", "999", 1),
        ("8000", "n/d", 1),
        ("8000", None, 1),
    ]
    families_df = ownership.find_fund_families(
        make_ownership_lines_df(spark, *rows, *rows[:9], *ignored_rows)
    )
    assert_same_rows(
        families_df,
        ((fund, min(members), len(members)) for fund, members in components.items()),
    )


@pytest.mark.parametrize("depth", [0, 1, 8])
def test_look_through_matches_recursive_expansion(spark, depth):
    portfolios = {
        str(i): [(str(i + 1), 3, "Cota"), (None, 1, f"T{i}")] for i in range(10, 21)
    }
    portfolios["1"] = [("1", 1, "Cota"), ("2", 1, None), ("20", 2, "")]
    portfolios["2"] = [("1", 5, "Outra cota"), ("14", 1, "Cota"), (None, 2, "T2")]

    def expand_holdings(fund, levels):
        total = sum(value for _, value, _ in portfolios[fund])
        weights = Counter()
        for held, value, asset_type in portfolios[fund]:
            should_expand = levels and held in portfolios
            underlying = (
                expand_holdings(held, levels - 1)
                if should_expand
                else {asset_type or "Não classificado": 1}
            )
            weights.update(
                {name: weight * value / total for name, weight in underlying.items()}
            )
        return weights

    lines = [
        (f, held, v, JAN, asset_type)
        for f, rows in portfolios.items()
        for held, v, asset_type in rows
    ]
    edge_case_lines = [("21", "1", 1, FEB, "Cota"), ("10", None, -9, JAN, "Short")]
    result_df = ownership.compute_look_through_allocation(
        make_ownership_lines_df(spark, *lines, *edge_case_lines), depth
    )
    expected = [
        (fund, *entry)
        for fund in portfolios
        for entry in expand_holdings(fund, depth).items()
    ]
    assert_same_rows(
        result_df.drop("data_referencia"), [*expected, ("21", "Cota", 1.0)]
    )


@pytest.fixture(scope="module")
def look_alikes(spark):
    """Return holdings based on a few model portfolios and their pairwise Jaccard similarities."""
    rng = random.Random(5)
    models = [rng.sample(range(1, 80), size) for size in (9, 10, 12, 20, 21, 40)]
    assets = {"900": set(range(100, 117)), "901": set(range(103, 120))}
    for fund in range(120):
        model = rng.choice(models)
        sampled_assets = rng.sample(model, len(model) - rng.choice([0, 0, 1, 3]))
        assets[str(fund)] = {
            0,
            *sampled_assets,
            *rng.sample(range(80), rng.choice([0, 0, 2])),
        }
    pairs = [
        (
            a,
            b,
            len(assets[a] & assets[b]),
            len(assets[a] & assets[b]) / len(assets[a] | assets[b]),
        )
        for a, b in combinations(
            sorted(fund for fund in assets if len(assets[fund]) >= 10), 2
        )
    ]
    assert ("900", "901", 14, 0.7) in pairs
    positions = [
        (f, JAN, "T", "E", str(isin), 1)
        for f, isins in assets.items()
        for isin in isins
    ]
    edge_case_rows = [
        *positions[:50],
        ("900", JAN, "T", "E", None, 1),
        ("900", FEB, "T", "E", "5", 1),
    ]
    return make_holdings_df(spark, *positions, *edge_case_rows), pairs


@pytest.mark.parametrize("threshold", [0.7, 0.4])
def test_similar_portfolios_match_brute_force(look_alikes, threshold):
    holdings_df, pairs = look_alikes
    similar_df = similarity.find_similar_portfolios(holdings_df, threshold)
    assert_same_rows(
        similar_df.drop("data_referencia"), (p for p in pairs if p[3] >= threshold)
    )


def test_dissimilar_portfolios_materialize_no_table_larger_than_input(spark):
    rng = random.Random(7)
    assets = {str(fund): rng.sample(range(400), 12) for fund in range(200)}
    assets["twin"] = [*assets["0"], 400]
    positions = [
        (f, JAN, "T", "E", str(isin), 1)
        for f, isins in assets.items()
        for isin in isins
    ]
    materialized_dfs = []
    with scratch_space() as materialize:

        def materialize_spy(*args):
            materialized_dfs.append(materialize(*args))
            return materialized_dfs[-1]

        with use_materializer(materialize_spy):
            similar_df = similarity.find_similar_portfolios(
                make_holdings_df(spark, *positions)
            )
        assert values(similar_df) == [(JAN, "0", "twin", 12, 12 / 13)]
        assert max(df.count() for df in materialized_dfs) <= len(positions)


def test_yearly_return_base_date_handles_leap_days(spark):
    days = [
        "2023-02-28",
        "2023-03-01",
        "2024-02-28",
        "2024-02-29",
        "2025-02-28",
        "2030-01-01",
    ]
    rolling_df = risk.compute_rolling_risk_return(
        make_quotes_df(spark, *(("1", day, 1) for day in days))
    )
    base_dates = [None, None, "2023-02-28", "2023-02-28", "2024-02-28", "2025-02-28"]
    assert values(rolling_df, "data_cotacao", "base_date") == list(
        zip(days, base_dates)
    )


def test_tied_peers_share_rank_and_even_sized_class_interpolates_median(spark):
    returns = {"1": 5, "2": 5 + 1e-12, "3": 1, "4": -1, "5": None}
    monthly_df = table(
        spark,
        "cnpj string, return_pct double, report_month date",
        *((*entry, "2024-01-01") for entry in returns.items()),
    )
    funds_df = make_funds_df(
        spark, *({"cnpj": fund, "classe_anbima": "-"} for fund in returns)
    )
    ranking_df = performance.rank_peers(monthly_df, funds_df).select(
        "cnpj", "rank_no", "peer_median_pct"
    )
    assert_same_rows(
        ranking_df, [("1", 1, 3.0), ("2", 1, 3.0), ("3", 3, 3.0), ("4", 4, 3.0)]
    )


@pytest.mark.parametrize("tables", ["market", "odd_market"])
def test_approx_return_quantiles_are_within_rank_tolerance(spark, request, tables):
    folder = request.getfixturevalue(tables)
    groups = connect_duckdb(folder).execute(
        f"""SELECT categoria_cvm, strftime(data_cotacao, '%Y-%m-01'), list_sort(list(retorno_pct))
            FROM ({fund_pages.DAILY_RETURNS_SQL}) JOIN ({staging.FUNDS_SQL}) USING (cnpj)
            WHERE seq > 1 GROUP BY ALL ORDER BY 1 NULLS FIRST, 2"""
    )
    estimates = values(performance_queries.approx_return_quantiles(spark, folder))
    for estimate, (*key, returns) in zip(estimates, groups.fetchall(), strict=True):
        count = len(returns)
        tolerance = 0.005 * len(returns) + 1
        assert estimate[:3] == (*key, count)
        for quantile, value in zip(
            [0.01, 0.05, 0.5, 0.95, 0.99], estimate[3:], strict=True
        ):
            min_rank = bisect_left(returns, value) + 1
            max_rank = bisect_right(returns, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
