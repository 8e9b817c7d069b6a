"""Data-quality reports: format profiling, rejected rows, missing data and source reconciliation."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_sub,
    element_at,
    explode,
    get,
    isnotnull,
    lead,
    lit,
    max_by,
    min_by,
    months_between,
    posexplode,
    size,
    sort_array,
    trim,
    when,
)

from lastro.functions.dates import (
    matching_format_position,
    parse_file_month,
    parse_iso_date,
    month_start,
    parse_date,
)
from lastro.functions.numbers import (
    parse_locale_number,
    percent_of,
    relative_change,
    total,
)
from lastro.functions.text import extract_digits, filing_fund_id, is_well_formed_id
from lastro.operators import conform, facts
from lastro.operators.dimensions import filter_registered_funds
from lastro.operators.skew import join_lookup
from lastro.schemas import FUND_DAY_KEY, PORTFOLIO_KEY
from lastro.storage import materialize


def profile_date_formats(
    df: DataFrame, column: str, patterns: Sequence[str], *, strict: bool = False
) -> DataFrame:
    """Count each distinct raw value of a date column and report which pattern parses it."""
    value_counts = df.groupBy(col(column).alias("raw_date")).agg(
        count("*").alias("line_count")
    )
    return value_counts.select(
        "raw_date",
        parse_date("raw_date", patterns, strict=strict).alias("parsed_date"),
        matching_format_position("raw_date", patterns).alias("format_no"),
        "line_count",
    )


def profile_number_formats(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count plain, decimal-comma, blank and unparseable values per file and numeric field.

    This shows how many values a parser would lose without decimal-comma support.
    """
    raw_value = col("text")
    number_format = (
        when(coalesce(trim(raw_value), lit("")) == "", "blank")
        .when(parse_locale_number(raw_value).isNull(), "junk")
        .when(raw_value.contains(","), "decimal_comma")
        .otherwise("plain")
    )
    formats = ("plain", "decimal_comma", "blank", "junk")
    return (
        lines.unpivot("file_name", list(fields), "field", "text")
        .withColumn("reading", number_format)
        .groupBy("file_name", "field")
        .agg(*(count_if(col("reading") == fmt).alias(fmt) for fmt in formats))
    )


def compute_filing_delays(filings: Mapping[str, DataFrame]) -> DataFrame:
    """Count each filing's raw lines by the delay in months from reporting month to file month.

    ``complete_pct`` is the cumulative percentage received within that delay, which indicates how
    many recent months a run should skip.
    """
    tagged_dfs = (
        df.select(lit(name).alias("filing"), "file_name", "dt_comptc")
        for name, df in filings.items()
    )
    delay = months_between(
        parse_file_month("file_name"), month_start(parse_iso_date("dt_comptc"))
    ).cast("int")
    filing_window = Window.partitionBy("filing")
    line_count = F.sum("line_count")
    cumulative_pct = percent_of(
        line_count.over(filing_window.orderBy("months_late")),
        line_count.over(filing_window),
    )
    # Pre-aggregate so that only distinct values need to be parsed.
    value_counts = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("filing", "file_name", "dt_comptc")
        .count()
    )
    return (
        conform.filter_without_pushdown(
            value_counts.withColumn("months_late", delay), isnotnull("months_late")
        )
        .groupBy("filing", "months_late")
        .agg(F.sum("count").alias("line_count"))
        .withColumn("complete_pct", cumulative_pct)
    )


def find_restatements(filings: DataFrame) -> DataFrame:
    """Return fund-days whose NAV differs between the first and last valid lines."""
    return (
        facts.filter_valid_quotes_with_id(filings)
        .groupBy(*FUND_DAY_KEY)
        .agg(
            count("*").alias("versions"),
            min_by("valor_cota", "line_id").alias("first_nav"),
            max_by("valor_cota", "line_id").alias("last_nav"),
        )
        .filter(col("first_nav") != col("last_nav"))
        .withColumn("change_pct", relative_change("last_nav", "first_nav") * 100)
    )


def find_rejected_daily_lines(lines: DataFrame, funds: DataFrame) -> DataFrame:
    """Return raw lines excluded from the daily fact, each with its first rejection reason."""
    raw_columns = ("dt_comptc", "vl_quota", "vl_patrim_liq")
    conformed = conform.daily_filings(lines, "line_id", "file_name", *raw_columns)
    reason = (
        _key_rejection_reason("data_cotacao")
        .when(col("valor_cota").isNull(), "bad_nav")
        .when(col("valor_cota") <= 0, "nonpositive_nav")
        .when(col("patrimonio_liquido").isNull(), "bad_net_assets")
    )
    return (
        _with_registered_flag(conformed, funds)
        .select("line_id", "file_name", "cnpj", reason.alias("reason"), *raw_columns)
        .filter(col("reason").isNotNull())
    )


def summarize_holdings_outcomes(lines: DataFrame, funds: DataFrame) -> DataFrame:
    """Summarize the portfolio lines and value kept, or rejected by each rule, per archive."""
    outcome = (
        _key_rejection_reason("data_referencia")
        .when(col("valor_mercado").isNull(), "bad_value")
        .when(col("valor_mercado") <= 0, "nonpositive_value")
        .when(col("tipo_ativo").isNull(), "no_type")
        .when(col("emissor").isNull(), "no_issuer")
        .when(col("isin").isNull(), "no_code")
        .otherwise("kept")
    )
    return (
        _with_registered_flag(lines, funds)
        .groupBy("file_name", outcome.alias("outcome"))
        .agg(
            count("*").alias("line_count"),
            count_distinct("cnpj").alias("funds"),
            total("valor_mercado").alias("valor_mercado"),
        )
    )


def build_fund_id_audit(
    registry: DataFrame, filings: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the occurrences of each normalized fund id in the registry and in each raw filing.

    ``filings`` maps each output count column to the DataFrame whose rows it counts.
    """
    count_columns = ["registry_entries", *filings]
    id_dfs = [registry.select(extract_digits("cnpj"))]
    id_dfs += [df.select(filing_fund_id()) for df in filings.values()]
    tagged_dfs = (
        df.toDF("cnpj").withColumn("source", lit(i)) for i, df in enumerate(id_dfs)
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("cnpj")
        .agg(
            *(
                count_if(col("source") == i).alias(name)
                for i, name in enumerate(count_columns)
            )
        )
        .select("cnpj", is_well_formed_id("cnpj").alias("well_formed"), *count_columns)
    )


def find_filing_gaps(quotes: DataFrame, funds: DataFrame) -> DataFrame:
    """Find ranges of market days with no quote, after each registered fund's first quote.

    A market day is a day on which any fund has a quote. Gaps are detected by comparing a fund's
    consecutive quotes, which avoids a cross join of funds and days.
    """
    fund_days = materialize(quotes.select(*FUND_DAY_KEY).distinct(), "fund-days")
    day_index = col("day_no")
    market_days = col("days")
    calendar = (
        fund_days.agg(sort_array(collect_set("data_cotacao")).alias("days"))
        .select("days", posexplode("days").alias("day_no", "data_cotacao"))
        .select(
            "data_cotacao",
            (size(market_days) - 1 - day_index).alias("days_left"),
            get(market_days, day_index - 1).alias("day_before"),
            get(market_days, day_index + 1).alias("day_after"),
            element_at(market_days, -1).alias("last_day"),
        )
    )
    fund_window = Window.partitionBy("cnpj").orderBy("data_cotacao")
    next_days_left = lead("days_left").over(fund_window)
    missing_days = col("days_left") - coalesce(next_days_left + 1, lit(0))
    return (
        join_lookup(
            filter_registered_funds(fund_days, funds), calendar, ["data_cotacao"]
        )
        .select(
            "cnpj",
            col("day_after").alias("gap_start"),
            coalesce(lead("day_before").over(fund_window), "last_day").alias("gap_end"),
            missing_days.cast("bigint").alias("missing_days"),
            next_days_left.isNull().alias("still_open"),
        )
        .filter(col("missing_days") > 0)
    )


def reconcile_exchange_quotes(
    exchange_quotes: DataFrame, current_quotes: DataFrame, tolerance: float = 0.0001
) -> DataFrame:
    """Compare each exchange NAV with the regulator's for that day. ``tolerance`` is relative."""
    is_valid = (
        (col("cnpj") != "") & col("data_cotacao").isNotNull() & (col("valor_cota") > 0)
    )
    exchange_navs = conform.filter_without_pushdown(exchange_quotes, is_valid).select(
        *FUND_DAY_KEY, col("valor_cota").alias("exchange_nav")
    )
    regulator_navs = current_quotes.select(
        *FUND_DAY_KEY, col("valor_cota").alias("regulator_nav")
    )
    status = (
        when(col("regulator_nav").isNull(), "exchange_only")
        .when(_is_within_tolerance("exchange_nav", "regulator_nav", tolerance), "match")
        .otherwise("mismatch")
    )
    return join_lookup(exchange_navs, regulator_navs, FUND_DAY_KEY, "left").withColumn(
        "status", status
    )


def reconcile_net_assets(
    net_assets: DataFrame,
    portfolio_lines: DataFrame,
    current_quotes: DataFrame,
    tolerance: float = 0.02,
    lookback_days: int = 7,
) -> DataFrame:
    """Compare month-end net assets with the same archive's portfolio total and a daily quote.

    The quote is the fund's latest within ``lookback_days`` up to the month end. Exploding the few
    lookback dates turns the as-of join into an equi-join.
    """
    archive_portfolio_key = ["file_name", *PORTFOLIO_KEY]
    totals = portfolio_lines.groupBy(*archive_portfolio_key).agg(
        F.sum("valor_mercado").alias("portfolio_total")
    )
    lookback_dates = array(
        *(date_sub("data_referencia", offset) for offset in range(lookback_days + 1))
    )
    # The distinct dates are few enough to broadcast, which filters the quotes before the shuffle.
    distinct_dates = net_assets.select(
        explode(lookback_dates).alias("data_cotacao")
    ).distinct()
    candidate_quotes = current_quotes.join(
        broadcast(distinct_dates), "data_cotacao", "left_semi"
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would otherwise
    # broadcast the exploded rows.
    recent_quotes = (
        net_assets.select(*PORTFOLIO_KEY)
        .distinct()
        .withColumn("data_cotacao", explode(lookback_dates))
        .join(candidate_quotes.hint("merge"), list(FUND_DAY_KEY))
        .groupBy(*PORTFOLIO_KEY)
        .agg(
            F.max("data_cotacao").alias("quote_date"),
            max_by("patrimonio_liquido", "data_cotacao").alias("daily_net_assets"),
        )
    )
    with_totals = net_assets.join(totals.hint("merge"), archive_portfolio_key, "left")
    return join_lookup(
        with_totals, recent_quotes.hint("merge"), PORTFOLIO_KEY, "left"
    ).withColumns(
        {
            "portfolio_agrees": _is_within_tolerance(
                "portfolio_total", "patrimonio_liquido", tolerance
            ),
            "daily_agrees": _is_within_tolerance(
                "daily_net_assets", "patrimonio_liquido", tolerance
            ),
        }
    )


def _with_registered_flag(df: DataFrame, funds: DataFrame) -> DataFrame:
    return join_lookup(
        df, funds.select("cnpj", lit(True).alias("registered")), ["cnpj"], "left"
    )


def _key_rejection_reason(date_column: str) -> Column:
    return (
        when(col("cnpj") == "", "no_id")
        .when(col("registered").isNull(), "unregistered")
        .when(col(date_column).isNull(), "bad_date")
    )


def _is_within_tolerance(
    value_column: str, base_column: str, tolerance: float
) -> Column:
    return F.abs(col(value_column) - col(base_column)) <= tolerance * F.abs(base_column)
