"""Tests for reading archives, profile files and workbooks. All corrupt content is synthetic."""

import csv
import hashlib
import io
import random
from datetime import date
from urllib.parse import unquote

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from lastro import schemas
from lastro.functions.dates import MonthWindow
from lastro.plans import ingest
from lastro.queries.landed_files import stage_source_columns
from lastro.sources import filings, landing, unpack
from lastro.sources.archives import extract_member_chunks
from tests.landed import (
    DAILY_HEADER,
    make_archive,
    make_daily_archive,
    make_landed_files_df,
    make_text_row,
    make_workbook,
)
from tests.support import make_funds_df, values

DAY = "2023-01-31"
VALID_DAILY_ARCHIVE = make_daily_archive(f"1;{DAY};1.5;10")
MONTHLY_MEMBERS = {
    "x_cotistas.txt": f"CNPJ_FUNDO;DT_COMPTC;QT_COTISTAS;VL_PATRIM_LIQ\n1;{DAY};5;100",
    "x_carteira.csv": "CNPJ_FUNDO;TP_APLIC;TP_ATIVO;EMISSOR;VL_MERC_POS_FINAL\n1;ACOES;N/A; E ;-1",
}


def read_report(spark, output_dir, name):
    return spark.read.parquet(str(output_dir / "reports" / name))


def test_daily_columns_are_matched_by_name(spark, tmp_path):
    drifted_csv = '\N{BYTE ORDER MARK}"VL_QUOTA";OBS;CNPJ_FUNDO_CLASSE;DT_COMPTC\r\n'
    drifted_csv += f'2;"a;""b""\nc";00.2;{DAY}\r\n\r\n3\r\n'
    members = {
        "notes.txt": "?",
        "skipped.CSV": "?",
        "used.csv": drifted_csv,
        "later.csv": "?",
    }
    files = {
        "a/inf_diario_fi_202301.zip": VALID_DAILY_ARCHIVE,
        "inf_diario_fim_202302.zip": make_archive(members),
    }
    quotes = ingest.ingest_daily(make_landed_files_df(spark, files), str(tmp_path))
    assert values(
        quotes, "cnpj", "data_cotacao", "valor_cota", "patrimonio_liquido"
    ) == [
        ("", None, 3, None),
        ("002", DAY, 2, None),
        ("1", DAY, 1.5, 10),
    ]


def test_invalid_daily_file_is_skipped_entirely_and_reported(spark, tmp_path, caplog):
    invalid_files = {
        "empty": b"",
        "page": b"<html>not found</html>",
        "cut": VALID_DAILY_ARCHIVE[:-30],
        "checksum": VALID_DAILY_ARCHIVE.replace(b"1.5", b"9.5"),
        "side_file": make_archive({"a.csv": DAILY_HEADER, "a.txt": "note"}).replace(
            b"note", b"nope"
        ),
        "no_member": make_archive({"daily.txt": DAILY_HEADER}),
        "no_header": make_archive({"daily.csv": ""}),
        "latin": make_archive(
            {"daily.csv": f"{DAILY_HEADER}1;{DAY};1;1\nação".encode("latin-1")}
        ),
        "surplus": make_daily_archive(f"1;{DAY};1;1", f"1;{DAY};1;1;"),
    }
    files = {
        f"{name}/inf_diario_fi_202301.zip": c
        for name, c in {**invalid_files, "good": VALID_DAILY_ARCHIVE}.items()
    }
    quotes = ingest.ingest_daily(make_landed_files_df(spark, files), str(tmp_path))
    assert values(quotes, "valor_cota") == [1.5]
    skipped = values(
        read_report(spark, tmp_path, "unreadable_daily_files"), "file_path", "reason"
    )
    assert [path.split("/")[0] for path, reason in skipped if reason] == sorted(
        invalid_files
    )
    assert f"files: {len(invalid_files)}" in caplog.text


def test_supports_fallback_encoding_and_extra_columns(spark):
    csv_text = "CNPJ_FUNDO;OBS\n" + "1;plain\n" * 20_000 + "1;ação"
    members = {
        "202301": csv_text.encode("latin-1"),
        "202302": "CNPJ_FUNDO;Nota\n2;ação",
    }
    files = {
        f"inf_diario_fi_{month}.zip": make_archive({"a.csv": m})
        for month, m in members.items()
    }
    unpacked = filings.Filings.unpack(
        make_landed_files_df(spark, files), "daily", second_encoding="latin-1"
    )
    lines = unpacked.lines(
        schemas.DAILY_LINES, unpacked.extra_headers(schemas.DAILY_LINES)
    )
    assert values(lines.groupBy("cnpj_fundo", "extras.Nota", "extras.OBS").count()) == [
        ("1", None, "ação", 1),
        ("1", None, "plain", 20_000),
        ("2", "ação", None, 1),
    ]


def test_unused_fields_are_pruned(spark):
    header = "TP_FUNDO;DELIB_ASSEMB;CNPJ_FUNDO;OBS;NR_COTST_PF;NR_COTST_NOVO"
    records = [
        'FI;"unread;\nação";1é;unread;2;3',
        ";unread",
        "FI;;4;;;5;unread",
        "FI;unread;6",
    ]
    files = {
        "perfil_mensal_fi_202301.csv": "\n".join([header, *records]).encode("latin-1")
    }
    unpacked = filings.Filings.unpack(
        make_landed_files_df(spark, files), landing.PROFILE
    )
    assert unpacked.rows.filter("contains(records, 'unread')").isEmpty()
    lines = unpacked.lines(schemas.PROFILE_LINES).collect()
    assert [(line.cnpj_fundo, line.holder_buckets[-2:]) for line in lines] == [
        ("1é", ["2", "3"]),
        (None, [None, None]),
        ("4", ["", "5"]),
        ("6", [None, None]),
    ]
    assert unpacked.outcomes().first().header == header.split(";")


def test_path_patterns_support_sender_wildcard(spark):
    paths = ["q.xlsx", "a/q.xlsx", "a/r.xlsx", "b/c/q.xlsx", "b/r.xlsx", "b/xq.xlsx"]
    files = make_landed_files_df(spark, dict.fromkeys(paths, b""))
    patterns = ["*/q.xlsx", "a/r.xlsx", "*/absent.xlsx", "r.xlsx"]
    assert values(
        files.filter(landing.matches_any_path(patterns)), "file_path"
    ) == sorted(paths[:4])
    assert values(landing.find_missing_files(files, patterns)) == [
        ("", "r.xlsx"),
        ("*", "absent.xlsx"),
    ]


def test_staging_preserves_all_source_columns(spark, tmp_path):
    daily_csv = f"CNPJ_FUNDO;VL_PATRIM_LIQ;FONTE;a.b;;DT_COMPTC\n01;912345678.90; x ;N/A;y;{DAY}\n;1e-5"
    files = {
        "inf_diario_fi_202301.zip": make_archive({"a.csv": daily_csv}),
        "inf_mensal_fi_202301.zip": make_archive(MONTHLY_MEMBERS),
    }
    make_landed_files_df(spark, files).write.parquet(f"{tmp_path}/landed_files.parquet")
    staged = stage_source_columns(spark, str(tmp_path), str(tmp_path / "out"))
    assert values(staged.drop("file_path")) == [
        ("daily", "", None, "1e-05", []),
        ("daily", "01", DAY, "912345678.9", [("", "y"), ("FONTE", " x ")]),
        ("holders", "1", DAY, "100.0", []),
        ("holdings", "1", None, "-1.0", []),
    ]
    output_csv = next((tmp_path / "out/staging/daily").glob("*.csv")).read_text()
    assert output_csv.splitlines()[0].endswith(",fonte,_,FONTE_,a.b")


@pytest.mark.parametrize("listed_discards", [1000, 0])
def test_multi_block_file_is_ingested_atomically(spark, monkeypatch, listed_discards):
    monkeypatch.setattr(filings, "MAX_LISTED_DISCARDS", listed_discards)
    lines = [f"{i};{DAY};1;1" for i in range(unpack.BLOCK_CHARACTERS)]
    files = {
        "inf_diario_fi_202301.zip": make_daily_archive(*lines),
        "inf_diario_fi_202302.zip": make_daily_archive(*lines, "1;2;3;4;5"),
    }
    unpacked = filings.Filings.unpack(make_landed_files_df(spark, files), landing.DAILY)
    parsed = unpacked.lines(schemas.DAILY_LINES)
    counts = (
        parsed.groupBy("file_path", "cnpj_fundo")
        .count()
        .groupBy("file_path", "count")
        .count()
    )
    assert values(counts) == [("inf_diario_fi_202301.zip", 1, len(lines))]
    assert values(unpacked.problems(), "file_path") == ["inf_diario_fi_202302.zip"]


@pytest.mark.parametrize("later_line", ["3;4", '"3";4'])
def test_file_with_unterminated_quote_is_rejected(spark, later_line):
    text = DAILY_HEADER + '1;2\n"2;3\n' + f"{later_line}\n" * 50_000
    files = {
        "inf_diario_fi_202301.zip": make_archive({"a.csv": text}),
        "inf_mensal_fi_202301.zip": make_archive({"carteira": text, "cotistas": text}),
        "cda_fi_202301.zip": make_archive({"blc.csv": text}),
        "perfil_mensal_fi_202301.csv": text.encode(),
    }
    audit = filings.audit_files(make_landed_files_df(spark, files))
    expected = "rejected", 0, "a quote is never closed"
    assert values(audit, "status", "line_count", "reason") == [expected] * 4


@pytest.mark.parametrize("block_characters", [1, 7, 1000])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_fields_round_trip_across_block_boundaries(
    monkeypatch, block_characters, quoting
):
    monkeypatch.setattr(unpack, "BLOCK_CHARACTERS", block_characters)
    rng = random.Random(0)
    tokens = [*'aé ;"\r\n%|q', "%3B"]
    fields = ["".join(rng.choices(tokens, k=i % 5)) for i in range(3000)]
    rows = [fields[start : start + 3] for start in range(0, 3000, 3)]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";", quoting=quoting).writerows(rows)
    content = (buffer.getvalue() + '\n \r\n5" disk;"a"b\r""').encode("latin-1")
    batch = pa.record_batch(
        {"path": ["a"], "dataset": [landing.PROFILE], "bytes": [content]}
    )

    *blocks, outcome = pa.Table.from_batches(
        unpack.unpack_files([batch], True, None)
    ).to_pylist()
    lines = [
        line for b in blocks if b["line_count"] for line in b["records"].split("\n")
    ]
    parsed_rows = [
        outcome["header"],
        *([*map(unquote, line.split(";"))] for line in lines),
    ]
    assert parsed_rows == [*rows, ['5" disk', "ab"], [""]] and outcome[
        "line_count"
    ] == len(lines)


def test_ingestion_requires_at_least_one_readable_daily_file(spark, tmp_path):
    name = "inf_diario_fi_202301.zip"
    with pytest.raises(ingest.IngestionError):
        ingest.ingest_daily(
            make_landed_files_df(
                spark, {name: b"", f"{name}.old": VALID_DAILY_ARCHIVE}
            ),
            str(tmp_path),
        )
    header_only = make_landed_files_df(spark, {name: make_daily_archive()})
    assert ingest.ingest_daily(header_only, str(tmp_path)).isEmpty()


def test_monthly_members_are_matched_by_name_and_fail_independently(spark, tmp_path):
    files = {
        "inf_mensal_fi_202301.zip": make_archive(MONTHLY_MEMBERS),
        "inf_mensal_fi_202302.zip": make_archive(
            {**MONTHLY_MEMBERS, "x_carteira.csv": b"\xe7"}
        ),
    }
    holdings, holders = ingest.ingest_monthly(
        make_landed_files_df(spark, files), str(tmp_path)
    )
    assert values(holdings, "tipo_ativo", "emissor", "valor_mercado") == [
        ("ACOES", " E ", -1)
    ]
    assert values(holders, "data_referencia", "numero_cotistas") == [(DAY, 5)] * 2
    assert read_report(spark, tmp_path, "unreadable_monthly_files").count() == 1


def test_unreadable_input_returns_empty_tables_with_schema(spark, tmp_path):
    files = make_landed_files_df(
        spark, {"inf_mensal_fi_202301.zip": b"", "quotes.xlsx": b""}
    )
    holdings, holders = ingest.ingest_monthly(files, str(tmp_path))
    quotes = ingest.ingest_exchange(files, str(tmp_path))
    assert holdings.count() == holders.count() == quotes.count() == 0
    assert ("data_referencia", "date") in holders.dtypes
    assert ("valor_cota", "double") in quotes.dtypes


def test_fallback_files_are_routed_and_aggregated_per_archive(spark, tmp_path):
    issuer = 'Cia. "Ação"; S.A.\r\n100% + %3B'
    quoted = '"' + issuer.replace('"', '""') + '"'
    positions = "CNPJ_FUNDO;DT_COMPTC;TP_APLIC;DS_ATIVO;CD_ATIVO;VL_MERC_POS_FINAL\n"
    positions += (
        f"1;{DAY};;{quoted};X;1.000,5\n1;{DAY};;{quoted};X;2;surplus\n2;{DAY};T;E;X;2"
    )
    portfolio = make_archive(
        {
            "CDA_BLC_PL_1.CSV": positions.encode("latin-1"),
            "cda_PL_1.csv": f"CNPJ_FUNDO;DT_COMPTC;VL_PATRIM_LIQ\n1;{DAY};50",
            "cda_blc_notes.txt": positions,
            "cda_blc_empty.csv": "",
        }
    )
    profile = f"NR_COTST_NOVO;CNPJ_FUNDO;DT_COMPTC;ATA;NR_COTST_PJ\n2;1;{DAY};{'é' * 200_000};3"
    files = {
        "a/cda_fi_202301.zip": portfolio,
        "b/cda_fi_202301.zip": portfolio,
        "a/perfil_mensal_fi_202301.csv": profile.encode("latin-1"),
    }
    holdings, holders = ingest.ingest_fallback(
        make_landed_files_df(spark, files), make_funds_df(spark, "1"), str(tmp_path)
    )
    assert values(holdings) == [("1", DAY, "", issuer, "X", 1002.5, "CVM")] * 2
    assert values(holders) == [("1", DAY, 5, 50, "CVM")] * 2


def test_corrupt_portfolio_archive_fails_job_unless_skipped(spark, tmp_path):
    files = make_landed_files_df(spark, {"cda_fi_202301.zip": b"PK"})
    with pytest.raises(ingest.IngestionError, match="cda_fi_202301.zip"):
        ingest.ingest_fallback(files, None, str(tmp_path))
    holdings, _ = ingest.ingest_fallback(files, None, str(tmp_path), skip_damaged=True)
    assert (
        holdings.isEmpty()
        and read_report(spark, tmp_path, "unreadable_portfolio_files").count() == 1
    )


def test_workbook_reader_handles_header_aliases_shared_strings_and_sparse_rows(
    spark, tmp_path
):
    headers = (
        " VALOR da Cota",
        "Segmento",
        "CNPJ",
        "Data de Referência",
        "patrimônio líquido",
    )
    rows = make_text_row(*headers)
    rows += '<row><c t="s"><v>0</v></c><c r="C2"><v>9599346000122</v></c><c><v>45353</v></c></row>'
    rows += (
        '<row><c r="A3"/><c t="s"><v>1</v></c></row><row><c r="AB4"><v>7</v></c></row>'
    )
    shared_strings = (
        "<si><r><t>1,</t></r><r><t>5</t></r><rPh><t>9</t></rPh></si><si><t/></si>"
    )
    files = {
        "full.xlsx": make_workbook(rows, shared_strings),
        "partial.xlsx": make_workbook(
            make_text_row("cnpj do fundo", "data") + make_text_row("1-2", "02/03/2024")
        ),
        "broken.xlsx": make_workbook("<row>"),
    }
    quotes = ingest.ingest_exchange(make_landed_files_df(spark, files), str(tmp_path))
    assert values(quotes, "cnpj", "data_cotacao", "valor_cota", "fonte") == [
        ("", None, None, "B3"),
        ("09599346000122", "2024-03-02", 1.5, "B3"),
        ("12", "2024-03-02", None, "B3"),
    ]
    error_report = read_report(spark, tmp_path, "unreadable_exchange_files")
    skipped = dict(values(error_report, "file_path", "skipped"))
    assert skipped == {"broken.xlsx": True, "partial.xlsx": False}


def test_member_chunks_reassemble_to_original_bytes(spark):
    members = {"folder/": b"", "folder/long.bin": bytes(range(250)), "empty": b""}
    files = {
        "a.zip": make_archive(members),
        "b.zip": VALID_DAILY_ARCHIVE.replace(b"1.5", b"9.5"),
        "c.ZIP": VALID_DAILY_ARCHIVE,
    }
    chunks = extract_member_chunks(make_landed_files_df(spark, files), chunk_bytes=100)
    parts = values(chunks.filter("member_no = 1"), "chunk_no", "content")
    assert b"".join(content for _, content in parts) == members["folder/long.bin"]
    assert values(
        chunks.filter("chunk_no = 0"), "member_no", "member_name", "sha256"
    ) == [
        (member_no, name, hashlib.sha256(members[name]).hexdigest())
        for member_no, name in enumerate(["folder/long.bin", "empty"], start=1)
    ]
    assert values(chunks.filter("reason IS NOT NULL"), "file_path") == ["b.zip"]


def test_audit_covers_every_file(spark):
    files = {
        "inf_diario_fi_202301.zip": make_daily_archive('"1\n2";;;'),
        "inf_diario_fi_202301.zip.old": VALID_DAILY_ARCHIVE,
        "inf_mensal_fi_202301.zip": make_archive(MONTHLY_MEMBERS),
        "inf_mensal_fi_202302.zip": make_archive({"cotistas": DAILY_HEADER}),
        "inf_mensal_fi_202303.zip": make_archive({"Carteira": DAILY_HEADER}),
        "perfil_mensal_fi_202301.csv": b"",
    }
    audit = filings.audit_files(make_landed_files_df(spark, files))
    assert [
        row[1:] for row in values(audit.withColumn("reason", audit.reason.isNotNull()))
    ] == [
        ("daily", "ok", 1, False),
        ("other", "ignored", 0, False),
        ("monthly", "ok", 2, False),
        ("monthly", "incomplete", 0, True),
        ("monthly", "rejected", 0, True),
        ("profile", "ok", 0, False),
    ]


def test_landing_directory_loads_as_landed_files_table(spark, tmp_path):
    (tmp_path / "landing/sender one").mkdir(parents=True)
    (tmp_path / "landing/sender one/inf_diario_fi_202301.zip").write_bytes(
        VALID_DAILY_ARCHIVE
    )
    files = landing.read_landed_files(spark, str(tmp_path / "landing"))
    assert values(ingest.ingest_daily(files, str(tmp_path / "out")), "valor_cota") == [
        1.5
    ]
    manifest = landing.build_manifest(files, MonthWindow.ending(date(2023, 2, 1), 2))
    assert values(manifest, "size_bytes") == [None] * 9 + [len(VALID_DAILY_ARCHIVE)]
    assert landing.build_manifest(
        files, MonthWindow.ending(date(2023, 2, 1), 0)
    ).isEmpty()


def test_files_in_single_row_group_are_repartitioned_across_tasks(
    spark, tmp_path, configure
):
    paths = spark.range(400, numPartitions=1).selectExpr("md5(string(id)) AS file_path")
    paths.write.parquet(str(tmp_path / "files"))
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    files = landing.repartition_files(spark.read.parquet(str(tmp_path / "files")))
    partition_sizes = values(files.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 400 and max(partition_sizes) < 100
