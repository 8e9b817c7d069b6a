"""Compare Spark jobs on the sample market data with a plain Python and DuckDB SQL reference."""

import hashlib
import io
from collections import defaultdict
from datetime import date
from zipfile import ZipFile

import pyarrow.parquet as pq
import pytest

from lastro import schemas
from lastro.queries import (
    cleaning,
    exports,
    fund_pages,
    landed_files,
    segments,
    staging,
)
from tests import landed, odd_tables
from tests.support import assert_matches_sql, assert_same_rows, connect_duckdb

# For a January 2025 run, the primary filing is discontinued and the first fallback has data.
MONTHLY_RUN_WINDOWS = {
    "inf_diario": ("202302", "202501"),
    **dict.fromkeys(["cda_blc", "cda_pl", "perfil_mensal"], ("202211", "202410")),
}


@pytest.fixture(scope="module")
def sheets(market):
    return landed.parse_reference_files(market)


@pytest.fixture(scope="module")
def unpacked(market, sheets, tmp_path_factory):
    registry = pq.read_table(f"{market}/fund_registry.parquet").to_pylist()
    tables = landed.build_line_tables(sheets)
    folder = tmp_path_factory.mktemp("lines")
    return odd_tables.write_tables(folder, fund_registry=registry, **tables)


def connect_with_date_windows(folder, windows):
    connection = connect_duckdb(folder)
    for table, (start_month, end_month) in windows.items():
        connection.execute(
            f"CREATE OR REPLACE VIEW {table} AS FROM '{folder}/{table}.parquet' "
            f"WHERE file_name[-10:-5] BETWEEN '{start_month}' AND '{end_month}'"
        )
    return connection


def query_staging_totals(connection):
    sql = "SELECT '{}', count(*), count(DISTINCT cnpj), min({day}), max({day}), sum({}) FROM ({})"
    daily = {"day": "data_cotacao"}
    monthly = {"day": "data_referencia"}
    statements = [
        sql.format(
            schemas.DAILY_FACT, "patrimonio_liquido", staging.DAILY_FACT_SQL, **daily
        ),
        sql.format(
            schemas.HOLDINGS_FACT, "valor_mercado", staging.HOLDINGS_FACT_SQL, **monthly
        ),
        sql.format(
            schemas.HOLDERS_FACT,
            "patrimonio_liquido",
            staging.HOLDERS_FACT_SQL,
            **monthly,
        ),
        f"SELECT 'dim_fundo', count(*) FROM ({staging.FUNDS_SQL})",
        f"SELECT table_name, count(*) FROM ({staging.SEGMENTS_SQL}) GROUP BY 1",
    ]
    rows = (
        row
        for statement in statements
        for row in connection.execute(statement).fetchall()
    )
    return [row + (None,) * (6 - len(row)) for row in rows]


def test_daily_archives(spark, market, unpacked):
    expected = f"""SELECT file_name AS file_path, typed.* EXCLUDE (line_id)
        FROM ({cleaning.DAILY_FILINGS_SQL}) typed JOIN inf_diario USING (line_id)"""
    result = landed_files.ingest_daily_archives(spark, market)
    assert_matches_sql(result, connect_duckdb(unpacked), expected)


def test_exchange_workbooks(spark, market, unpacked):
    result = landed_files.ingest_exchange_workbooks(spark, market).drop("file_path")
    assert_matches_sql(result, connect_duckdb(unpacked), cleaning.EXCHANGE_QUOTES_SQL)


@pytest.mark.parametrize(
    "query, holdings, holders",
    [
        (
            landed_files.ingest_monthly_archives,
            cleaning.MONTHLY_HOLDINGS_SQL,
            cleaning.MONTHLY_HOLDER_LINES_SQL,
        ),
        (
            landed_files.ingest_fallback_files,
            staging.HOLDINGS_FACT_SQL,
            staging.HOLDERS_FACT_SQL,
        ),
    ],
    ids=["primary", "fallback"],
)
def test_monthly_files(spark, market, unpacked, query, holdings, holders):
    result = query(spark, market).drop("file_path")
    expected = f"""SELECT {", ".join(result.columns)}
        FROM (SELECT 'holdings' AS kind, * FROM ({holdings})
              UNION ALL BY NAME SELECT 'holders' AS kind, * FROM ({holders}))"""
    assert_matches_sql(result, connect_duckdb(unpacked), expected)


def test_audit(spark, market, sheets):
    audit = landed_files.audit_landed_files(spark, market)
    expected = (
        (path, path in sheets, sum(len(lines) for _, _, lines in sheets.get(path, [])))
        for path in landed.load_landed_contents(market)
    )
    is_ingested = audit.status.isin("ok", "incomplete")
    assert_same_rows(audit.select("file_path", is_ingested, "line_count"), expected)


def test_header_drift(spark, market, sheets):
    months_by_header = defaultdict(list)
    for path, parsed_tables in sheets.items():
        for table, header, _ in parsed_tables:
            if dataset := {"inf_diario": "daily", "perfil_mensal": "profile"}.get(
                table
            ):
                month = date.fromisoformat(path[-10:-4] + "01")
                months_by_header[dataset, ";".join(header or [])].append(month)
    expected = (
        (dataset, header, header.count(";") + 1, len(months), min(months), max(months))
        for (dataset, header), months in months_by_header.items()
        if header
    )
    assert_same_rows(landed_files.profile_header_drift(spark, market), expected)


def test_exploded_archives(spark, market):
    expected = []
    for path, content in landed.load_landed_contents(market).items():
        try:
            archive = ZipFile(io.BytesIO(content if path.endswith(".zip") else b""))
            members = [
                (name, archive.read(name))
                for name in archive.namelist()
                if name[-1] != "/"
            ]
        except landed.READ_ERRORS:
            continue
        for member_no, (name, body) in enumerate(members, start=1):
            expected.append(
                (path, member_no, name, len(body), hashlib.sha256(body).hexdigest())
            )
    assert_same_rows(landed_files.explode_archives(spark, market), expected)


def test_star_schema_from_line_tables(spark, market):
    expected = query_staging_totals(
        connect_with_date_windows(market, MONTHLY_RUN_WINDOWS)
    )
    assert_same_rows(staging.build_star_schema(spark, market), expected)


def test_full_refresh(spark, market, unpacked):
    connection = connect_with_date_windows(unpacked, MONTHLY_RUN_WINDOWS)
    expected = [
        ("staging", *row[:2], *row[3:]) for row in query_staging_totals(connection)
    ]
    expected += connection.execute(
        f"""SELECT 'curated', table_name, count(*), min(data_cotacao), max(data_cotacao),
            sum(patrimonio_liquido) FROM ({segments.SEGMENT_DAYS_SQL}) GROUP BY table_name"""
    ).fetchall()
    assert_same_rows(exports.full_refresh(spark, market), expected)


def test_local_export(spark, market, unpacked):
    cvm_tables = ["inf_diario", "inf_mensal_carteira", "inf_mensal_cotistas"]
    windows = {
        **dict.fromkeys(cvm_tables, ("201911", "202410")),
        "b3_planilhas": ("", ""),
    }
    expected = f"""
        SELECT cnpj, dataset_path, daily_records, coalesce(n, 0) AS cotistas_records,
               total IS NOT NULL AS has_carteira, data_cotacao AS latest_date, valor_cota,
               data_referencia AS holdings_date, round(coalesce(total, 0), 2) AS holdings_total
        FROM ({fund_pages.FUND_INDEX_SQL})
        LEFT JOIN ({fund_pages.LATEST_SNAPSHOT_SQL}) USING (cnpj)
        LEFT JOIN (SELECT cnpj, count(data_referencia) AS n
                   FROM ({cleaning.MONTHLY_HOLDER_LINES_SQL}) GROUP BY cnpj) USING (cnpj)
        LEFT JOIN (SELECT cnpj, data_referencia, sum(valor_mercado) AS total
                   FROM ({cleaning.MONTHLY_HOLDINGS_SQL}) WHERE valor_mercado > 0 GROUP BY 1, 2
                   QUALIFY data_referencia = max(data_referencia) OVER (PARTITION BY cnpj))
          USING (cnpj)"""
    assert_matches_sql(
        exports.export_local(spark, market),
        connect_with_date_windows(unpacked, windows),
        expected,
    )
