"""The models beat their baselines on held-out data, avoid data leakage and are deterministic."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, substring, when

from lastro.analytics.performance import compute_monthly_performance
from lastro.models import categories, peer_groups, profiles, redemptions
from lastro.plans.history import History
from lastro.queries import learned, performance, staging
from lastro.storage import materialize
from tests.support import (
    get_data_folder,
    connect_duckdb,
    make_funds_df,
    make_holdings_df,
    table,
    values,
)

DAY = "2024-01-31"


@pytest.fixture(scope="module")
def small_market():
    return get_data_folder("sf0.001")


@pytest.fixture(scope="module")
def large_market():
    return get_data_folder("sf0.1")


@pytest.fixture(scope="module")
def holdings(spark, market):
    return materialize(History(spark, market).holdings_fact, "holdings")


def test_classifier_beats_majority_class_baseline(spark, large_market):
    rows = learned.classify_fund_category(spark, large_market).collect()
    labels = Counter(row.categoria_cvm for row in rows if row.fold == categories.TRAIN)
    test_rows = [row for row in rows if row.fold == categories.TEST]
    accuracy = np.mean([row.predicted == row.categoria_cvm for row in test_rows])
    baseline = np.mean(
        [row.categoria_cvm == labels.most_common(1)[0][0] for row in test_rows]
    )
    assert len(test_rows) >= 50 and accuracy >= baseline + 0.15
    assert all(row.predicted in labels and 0 <= row.confidence <= 1 for row in rows)


def test_predictions_ignore_held_out_labels_and_row_order(spark, market, holdings):
    funds = History(spark, market).funds
    is_held_out = substring("cnpj", 8, 1).isin("0", "5")
    relabelled = funds.withColumn(
        "categoria_cvm", when(is_held_out, "X").otherwise(funds.categoria_cvm)
    )
    expected = categories.classify_funds(holdings, funds)
    actual = categories.classify_funds(holdings.repartition(7, "isin"), relabelled)
    columns = ("cnpj", "predicted", "confidence")
    assert values(expected, *columns) == values(actual, *columns)


@pytest.mark.parametrize("label, expected", [("A", ("A", 1)), ("", (None, None))])
def test_classifier_handles_one_or_no_training_labels(spark, label, expected):
    funds = make_funds_df(
        spark,
        {"cnpj": "1", "categoria_cvm": label},
        {"cnpj": "00000005", "categoria_cvm": "B"},
    )
    holdings_df = make_holdings_df(
        spark, *((cnpj, DAY, "", "E", "X", 1) for cnpj in ("1", "00000005"))
    )
    predictions = categories.classify_funds(holdings_df, funds)
    assert values(predictions, "predicted", "confidence") == [expected] * 2


def test_classifier_supports_over_1000_classes(spark):
    samples = [
        (f"{label:07d}{fold}", str(label)) for label in range(1001) for fold in "15"
    ]
    funds = make_funds_df(
        spark, *({"cnpj": cnpj, "categoria_cvm": label} for cnpj, label in samples)
    )
    holdings_df = make_holdings_df(
        spark, *((cnpj, DAY, label, "E", "X", 1) for cnpj, label in samples)
    )
    assert categories.compute_held_out_accuracy(
        categories.classify_funds(holdings_df, funds)
    ) == (1001, 1)


def test_rare_asset_types_separate_clusters_despite_many_common_types(spark):
    common = [
        (str(fund), DAY, str(type_id), "E", "X", 1)
        for fund in range(32)
        for type_id in range(300)
    ]
    rare = [(str(fund), DAY, f"rare {fund % 8}", "E", "X", 300) for fund in range(32)]
    holdings_df = make_holdings_df(spark, *common, *rare)
    vector = (
        profiles.build_profile_vectors(profiles.compute_asset_type_weights(holdings_df))
        .first()
        .features
    )
    assert (len(vector), vector.numNonzeros()) == (308, 301)
    clusters = values(peer_groups.cluster_funds(holdings_df), "cnpj", "cluster_no")
    assert (
        len({(int(fund) % 8, label) for fund, label in clusters})
        == len({label for _, label in clusters})
        == 8
    )


def test_forecast_model_fits_on_ten_training_rows(spark):
    schema = (
        "cnpj string, report_month date, actual_rate double, evidence array<double>"
    )
    rows = [
        ("1", "2024-01-01", (0.1 + n / 20) ** 2, [n / 10, 0.0, 0.0, 0.0])
        for n in range(10)
    ]
    history = table(spark, schema, *rows, ("1", "2024-07-01", 0, [0.8, 0.0, 0.0, 0.0]))
    predicted = redemptions.forecast(history, date(2024, 7, 1)).first().predicted_rate
    assert predicted == pytest.approx(0.25, abs=0.001)


@pytest.mark.parametrize(
    "tables", ["small_market", "market", "large_market", "odd_market"]
)
def test_clusters_have_low_inertia_and_exact_centroid_distances(spark, request, tables):
    folder = request.getfixturevalue(tables)
    latest = connect_duckdb(folder).execute(f"""FROM ({staging.HOLDINGS_FACT_SQL})
            QUALIFY data_referencia = max(data_referencia) OVER (PARTITION BY cnpj)""")
    amounts = latest.df().pivot_table(
        "valor_mercado", "cnpj", "tipo_ativo", "sum", fill_value=0
    )
    weights = amounts.div(amounts.sum(axis=1), axis=0)
    clusters = (
        learned.cluster_allocations(spark, folder)
        .toPandas()
        .set_index("cnpj")
        .sort_index()
    )
    offsets = weights - weights.groupby(clusters.cluster_no).transform("mean")
    assert list(clusters.index) == list(weights.index) and set(
        clusters.cluster_no
    ) <= set(range(8))
    assert clusters.distance.to_numpy() == pytest.approx(
        np.linalg.norm(offsets, axis=1), abs=1e-10
    )
    assert (clusters.distance**2).sum() <= 0.55 * (
        (weights - weights.mean()) ** 2
    ).sum().sum()


def test_clusters_do_not_depend_on_partitioning(holdings, configure):
    expected = values(peer_groups.cluster_funds(holdings), "cnpj", "cluster_no")
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        values(peer_groups.cluster_funds(holdings.repartition(5)), "cnpj", "cluster_no")
        == expected
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_identical_profiles_share_a_cluster_on_small_inputs(spark, count):
    holdings_df = make_holdings_df(
        spark, *((str(i), DAY, "T", "E", "X", i + 1) for i in range(count))
    )
    clusters = peer_groups.cluster_funds(holdings_df)
    distances = peer_groups.compute_centroid_distances(
        clusters, peer_groups.compute_cluster_profiles(clusters)
    )
    assert values(distances, "cluster_no", "distance") == [(0, 0)] * count


def test_forecast_beats_training_median_baseline(spark, large_market):
    rates = (
        connect_duckdb(large_market)
        .execute(f"""WITH monthly AS ({performance.MONTHLY_PERFORMANCE_SQL})
            SELECT m.report_month >= '2024-07-01' AS is_forecast,
                   least(greatest(m.resgates / p.patrimonio_liquido, 0), 1) AS rate
            FROM monthly m JOIN monthly p
              ON m.cnpj = p.cnpj AND p.report_month = m.report_month - INTERVAL 1 MONTH
            WHERE p.patrimonio_liquido > 0 ORDER BY m.cnpj, m.report_month""")
        .df()
    )
    actual = rates.rate[rates.is_forecast]
    median = rates.rate[~rates.is_forecast].median()
    forecast = learned.forecast_redemptions(spark, large_market).toPandas()
    forecast = forecast.sort_values(["cnpj", "report_month"])
    assert forecast.actual_rate.to_numpy() == pytest.approx(actual.to_numpy())
    assert forecast.predicted_rate.between(0, 1).all()
    mae = (forecast.predicted_rate - forecast.actual_rate).abs().mean()
    assert len(actual) >= 500 and mae <= 0.9 * (actual - median).abs().mean()


@pytest.mark.parametrize("first_month", [date(2024, 7, 1), date(2000, 1, 1)])
def test_forecast_has_no_leakage_from_target_or_future_months(
    spark, market, first_month
):
    monthly = materialize(
        compute_monthly_performance(History(spark, market).current_quotes), "monthly"
    )
    on_or_after_cutoff = col("report_month") >= "2024-09-01"
    perturbed = monthly.withColumn(
        "resgates", when(on_or_after_cutoff, 1e9).otherwise(col("resgates"))
    )
    original_forecast, perturbed_forecast = (
        redemptions.forecast(redemptions.build_redemption_history(df), first_month)
        .where("report_month <= '2024-09-01'")
        .drop("actual_rate")
        for df in (monthly, perturbed)
    )
    assert values(original_forecast) == values(perturbed_forecast)
    assert None not in values(original_forecast, "predicted_rate")
