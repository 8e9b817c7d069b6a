"""Views of the holdings fact: allocation, top positions and time series for charts.

Positions can be heavily skewed towards one portfolio, so totals are aggregated and joined back
instead of computed over a window. Only a fund's per-date values, which are bounded by the number
of calendar dates, are ever collected in a single task.

A job that builds several views passes the result of :func:`materialize_portfolio_totals` to each
as ``totals``. If it is omitted, each view computes its own totals.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    inline,
    lit,
    struct,
    transform,
    when,
)

from lastro.functions.dates import ALL_DATES, DateRange
from lastro.functions.numbers import percent_of, round_like_numpy
from lastro.functions.text import asset_key, asset_label, asset_type_label
from lastro.operators.skew import join_lookup, with_row_number, get_top_n_per_group
from lastro.schemas import ASSET_KEY, PORTFOLIO_KEY
from lastro.storage import materialize

OTHER_ASSETS = "Outros"

_POSITION_TIEBREAK = ("isin", "emissor", "tipo_ativo")


def materialize_portfolio_totals(holdings: DataFrame) -> DataFrame:
    """Materialize each portfolio's unrounded ``total`` for reuse across views."""
    return materialize(_compute_totals(holdings), "totals")


def compute_allocation_by_type(holdings: DataFrame) -> DataFrame:
    """Sum market value by portfolio and asset type, keeping positive sums rounded to cents."""
    return (
        holdings.groupBy(*PORTFOLIO_KEY, "tipo_ativo")
        .agg(F.sum("valor_mercado").alias("valor_mercado"))
        .filter(col("valor_mercado") > 0)
        .withColumn("valor_mercado", round_like_numpy("valor_mercado", 2))
    )


def compute_share_by_type(holdings: DataFrame) -> DataFrame:
    """Compute each asset type's value and portfolio percentage, both from rounded values."""
    allocation_with_totals = _with_totals(compute_allocation_by_type(holdings))
    return allocation_with_totals.withColumn("percentual", _share_pct(2)).drop("total")


def compute_share_by_asset(
    holdings: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Compute each position's portfolio percentage from unrounded values, without regrouping."""
    return _compute_position_shares(_with_totals(holdings, totals))


def get_latest_portfolios(
    holdings: DataFrame,
    preferred_date: date | None = None,
    *,
    is_stored: bool = False,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return the positions of one portfolio per fund, with that portfolio's unrounded ``total``.

    The portfolio on ``preferred_date`` is selected if the fund has one, and its latest otherwise.
    Positions with a null date are excluded.

    Set ``is_stored`` if the holdings are cheap to read twice. The selected keys and totals are then
    materialized first, so Spark knows their actual size and avoids shuffling the positions as long
    as the selection is small enough to broadcast.
    """
    reference_date = col("data_referencia")
    candidate = struct(
        reference_date.eqNullSafe(lit(preferred_date)), reference_date, "total"
    )
    totals = _compute_totals(holdings) if totals is None else totals
    selected = (
        totals.groupBy("cnpj")
        .agg(F.max(when(reference_date.isNotNull(), candidate)).alias("choice"))
        .filter(col("choice").isNotNull())
        .select("cnpj", "choice.data_referencia", "choice.total")
    )
    return join_lookup(
        holdings,
        materialize(selected, "chosen") if is_stored else selected,
        PORTFOLIO_KEY,
    )


def latest_holdings(holdings: DataFrame) -> DataFrame:
    """Return all positions in each fund's latest portfolio, with percentages and the total."""
    return _with_published_total(get_latest_portfolios(holdings), "cnpj")


def get_top_holdings(
    holdings: DataFrame,
    top_n: int = 10,
    *,
    is_stored: bool = False,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return the ``top_n`` largest positions in each fund's latest portfolio.

    Percentages and the total are based on the full portfolio, before the limit is applied.
    """
    order_by = [
        -round_like_numpy("valor_mercado", 2),
        *_POSITION_TIEBREAK,
        -col("valor_mercado"),
    ]
    latest_positions = get_latest_portfolios(
        holdings, is_stored=is_stored, totals=totals
    )
    top_positions = get_top_n_per_group(
        latest_positions, ["cnpj"], order_by, top_n, "rank_no"
    )
    return _with_published_total(top_positions, "cnpj", "rank_no")


def get_holdings_on_date(holdings: DataFrame, target_date: date) -> DataFrame:
    """Rank each fund's positions on ``target_date``, falling back to its latest portfolio."""
    shares = _compute_position_shares(get_latest_portfolios(holdings, target_date))
    order_by = [-col("percentual"), -col("valor_mercado"), *_POSITION_TIEBREAK]
    return with_row_number(shares, ["cnpj"], order_by, "rank_no").select(
        "cnpj",
        "rank_no",
        "data_referencia",
        (col("data_referencia") != lit(target_date)).alias("is_fallback"),
        *ASSET_KEY,
        "valor_mercado",
        "percentual",
    )


def build_allocation_timeline(
    type_shares: DataFrame, period: DateRange = ALL_DATES
) -> DataFrame:
    """Build a dense grid of each fund's own dates and asset types in ``period``, gaps set to 0%."""
    points = (
        type_shares.filter(period.contains("data_referencia"))
        .groupBy(*PORTFOLIO_KEY, asset_type_label().alias("tipo_ativo"))
        .agg(F.sum("percentual").alias("percentual"))
    )
    calendars = points.groupBy("cnpj").agg(
        collect_set("data_referencia").alias("calendar")
    )
    series = join_lookup(
        _collect_series_points(points, "tipo_ativo"), calendars, ["cnpj"]
    )
    return _fill_gaps(series).select(*PORTFOLIO_KEY, "tipo_ativo", "percentual")


def get_top_assets_with_other(
    holdings: DataFrame, period: DateRange = ALL_DATES, top_n: int = 8
) -> DataFrame:
    """Return time series of each fund's top assets in ``period``, plus one series for all others.

    Assets are ranked by their percentages summed over the period. A fund with no portfolio in the
    period falls back to its full history.
    """
    period_shares = _compute_position_shares(
        _filter_period_with_fallback(holdings, period)
    ).select(*PORTFOLIO_KEY, "emissor", "isin", "percentual")
    shares = materialize(period_shares, "shares").withColumn("asset", asset_key())
    asset_weights = shares.groupBy("cnpj", "asset").agg(
        round_like_numpy(F.sum("percentual"), 4).alias("weight"),
        F.min(struct("data_referencia", asset_label().alias("label"), "isin")).alias(
            "first"
        ),
    )
    top_assets = get_top_n_per_group(
        asset_weights, ["cnpj"], [-col("weight"), "asset"], top_n, "series_no"
    ).select("cnpj", "asset", "series_no", "first.isin", "first.label")
    series_keys = ("series_no", "isin", "label")
    points = (
        join_lookup(shares.drop("isin"), top_assets, ["cnpj", "asset"], "left")
        .fillna({"series_no": top_n + 1, "label": OTHER_ASSETS})
        .groupBy(*PORTFOLIO_KEY, *series_keys)
        .agg(F.sum("percentual").alias("percentual"))
    )
    # Each fund now has at most ``top_n + 1`` rows per date, so later steps share one shuffle by fund.
    series = _collect_series_points(points.repartition("cnpj"), *series_keys)
    dates = collect_list("points.data_referencia").over(Window.partitionBy("cnpj"))
    return _fill_gaps(
        series.withColumn("calendar", array_compact(flatten(dates)))
    ).select("cnpj", "series_no", "data_referencia", "isin", "label", "percentual")


def _compute_totals(holdings: DataFrame) -> DataFrame:
    return holdings.groupBy(*PORTFOLIO_KEY).agg(F.sum("valor_mercado").alias("total"))


def _with_totals(holdings: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    totals = _compute_totals(holdings) if totals is None else totals
    # There is one total per portfolio, so use a shuffle hash join to avoid sorting the holdings.
    return join_lookup(holdings, totals.hint("shuffle_hash"), PORTFOLIO_KEY, "left")


def _share_pct(decimals: int) -> Column:
    return round_like_numpy(
        coalesce(percent_of("valor_mercado", "total"), lit(0.0)), decimals
    )


def _compute_position_shares(holdings_with_totals: DataFrame) -> DataFrame:
    return holdings_with_totals.select(
        *PORTFOLIO_KEY,
        *ASSET_KEY,
        round_like_numpy("valor_mercado", 2).alias("valor_mercado"),
        _share_pct(4).alias("percentual"),
    )


def _with_published_total(holdings_with_totals: DataFrame, *keys: str) -> DataFrame:
    return holdings_with_totals.select(
        *keys,
        "data_referencia",
        *ASSET_KEY,
        round_like_numpy("valor_mercado", 2).alias("valor_mercado"),
        _share_pct(2).alias("percentual"),
        round_like_numpy("total", 2).alias("total"),
    )


def _filter_period_with_fallback(holdings: DataFrame, period: DateRange) -> DataFrame:
    """Keep each fund's positions in ``period``, or all of them if none match, and add ``total``."""
    in_period = period.contains("data_referencia")
    selected_portfolios = (
        _compute_totals(holdings)
        .withColumn("any_inside", bool_or(in_period).over(Window.partitionBy("cnpj")))
        .filter(in_period | ~col("any_inside"))
    )
    return join_lookup(holdings, selected_portfolios, PORTFOLIO_KEY)


def _collect_series_points(points: DataFrame, *series_keys: str) -> DataFrame:
    """Aggregate to one row per fund and series, with its values in a ``points`` array."""
    return points.groupBy("cnpj", *series_keys).agg(
        collect_list(struct("data_referencia", "percentual")).alias("points")
    )


def _fill_gaps(series: DataFrame) -> DataFrame:
    """Explode each series' ``points`` into rows, filling missing ``calendar`` dates with 0%."""
    gaps = transform(
        array_except("calendar", "points.data_referencia"),
        lambda day: struct(day.alias("data_referencia"), lit(0.0).alias("percentual")),
    )
    return series.select("*", inline(concat("points", gaps))).drop("points", "calendar")
