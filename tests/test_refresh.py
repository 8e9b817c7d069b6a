"""End-to-end tests for the monthly refresh and its CLI."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from lastro import cli, schemas
from lastro.plans import ingest, publish, refresh
from lastro.plans.star_schema import RunSettings
from lastro.queries.exports import create_scratch_warehouse
from lastro.sources.csv_layers import read_csv
from lastro.storage import new_scratch_path
from tests.landed import (
    make_archive,
    make_daily_archive,
    make_landed_files_df,
    make_text_row,
    make_workbook,
)
from tests.support import make_raw_lines_df, values

FILES = {
    "a/inf_diario_fi_202411.zip": make_daily_archive("1;2024-11-29;1;100"),
    "a/inf_diario_fi_202412.zip": make_daily_archive(
        "1;2024-12-02;2;200", "2;2024-12-02;9;900"
    ),
    "a/inf_diario_fi_202501.zip": make_daily_archive("1;2024-10-31;3;300"),
    "a/inf_diario_fim_202501.zip": b"a made-up damaged archive",
    "a/cda_fi_202409.zip": make_archive(
        {"x_pl_.csv": "CNPJ_FUNDO;DT_COMPTC;VL_PATRIM_LIQ\n1;2024-09-30;5"}
    ),
    "a/quotes.xlsx": make_workbook(
        make_text_row("cnpj", "data", "valor da cota", "patrimônio líquido")
        + make_text_row("7", "02/12/2024", "4", "400")
    ),
}
DECEMBER_SETTINGS = RunSettings(date(2024, 12, 1), months=2)
JANUARY_SETTINGS = RunSettings(date(2025, 1, 1), months=2)


@pytest.fixture
def inputs(spark):
    entry = {"entry_no": 1, "cnpj": "1", "categoria_cvm": "A"}
    return make_landed_files_df(spark, FILES), make_raw_lines_df(
        spark, schemas.REGISTRY, entry
    )


def read_published_lines(folder) -> dict:
    """Return each JSON document's text and each CSV dataset's sorted rows across its part files."""
    contents = {
        path.relative_to(folder): path.read_text()
        for path in folder.glob("api/**/*.json")
    }
    for path in folder.rglob("*.csv"):
        dataset = path.parent.relative_to(folder)
        contents[dataset] = sorted(
            contents.get(dataset, []) + path.read_text().splitlines()[1:]
        )
    return contents


def test_restarted_run_matches_clean_run(spark, inputs, tmp_path, monkeypatch):
    def crash(*_):
        raise OSError("a made-up crash")

    warehouse = create_scratch_warehouse(spark)
    rerun_dir = tmp_path / "used"
    clean_dir = tmp_path / "clean"
    files, registry = inputs
    removed_fund = make_raw_lines_df(
        spark, schemas.REGISTRY, {"entry_no": 2, "cnpj": "2"}
    )
    refresh.run_full_refresh(
        files,
        registry.union(removed_fund),
        DECEMBER_SETTINGS,
        str(rerun_dir),
        warehouse,
    )
    # Simulate the partial output left by a killed export.
    (rerun_dir / "api.work/drafts-0").mkdir()
    (rerun_dir / "api.work/drafts-0/half").write_text('{"metadata":')
    scratch_dir = Path(new_scratch_path(spark, "probe").removeprefix("file:")).parent
    scratch_before = set(scratch_dir.iterdir())
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(refresh, "write_curated", crash)
        patch.setattr(publish, "write_index", crash)
        refresh.run_full_refresh(*inputs, JANUARY_SETTINGS, str(rerun_dir), warehouse)
    outputs = refresh.run_full_refresh(
        *inputs, JANUARY_SETTINGS, str(rerun_dir), warehouse
    )
    refresh.export_local(*inputs, JANUARY_SETTINGS, str(clean_dir))

    assert read_published_lines(rerun_dir) == read_published_lines(clean_dir)
    assert len(read_published_lines(rerun_dir)) == 7 + 3 + 2
    assert {path.name for path in (rerun_dir / "api").rglob("*")} == {
        "index.json",
        "funds",
        "1.json",
    }
    assert set(scratch_dir.iterdir()) == scratch_before
    by_category = spark.table(
        warehouse.table_name("curated_cotas_por_categoria", schemas.CURATED)
    )
    assert values(by_category) == [
        ("2024-10-31", "A", 3, 300),
        ("2024-12-02", None, 4, 400),
        ("2024-12-02", "A", 2, 200),
    ]
    holders = spark.table(warehouse.table_name(schemas.HOLDERS_FACT))
    assert values(holders) == [("1", "2024-09-30", 0, 5, "CVM")]
    unreadable = spark.read.parquet(f"{outputs.reports}/unreadable_files")
    assert values(unreadable, "file_path") == ["a/inf_diario_fim_202501.zip"]
    missing = values(
        spark.read.parquet(f"{outputs.reports}/missing_files"), "file_name"
    )
    assert {"inf_diario_fim_202412.zip", "cda_fi_202410.zip"} < set(missing)


def test_run_applies_ingestion_settings(spark, inputs, tmp_path):
    latin1_csv = (
        "CNPJ_FUNDO;DT_COMPTC;VL_QUOTA;VL_PATRIM_LIQ;OBS\n1;2024-12-03;1,5;1.000,5;ação"
    )
    undescribed_csv = (
        "CNPJ_FUNDO;DT_COMPTC;VL_MERC_POS_FINAL\n1;2024-10-31;1\n1;2024-10-31;2"
    )
    files = FILES | {
        "a/inf_diario_fim_202412.zip": make_archive(
            {"a.csv": latin1_csv.encode("latin-1")}
        ),
        "a/cda_fi_202410.zip": make_archive({"blc.csv": undescribed_csv}),
        "a/unlisted_202412.xlsx": FILES["a/quotes.xlsx"],
    }
    options = dict.fromkeys(
        ["decimal_commas", "keep_undescribed", "source_columns"], True
    )
    workbooks = ["a/quotes.xlsx", "absent.xlsx"]
    settings = replace(
        JANUARY_SETTINGS, workbooks=workbooks, second_encoding="latin-1", **options
    )
    outputs = refresh.export_local(
        make_landed_files_df(spark, files), inputs[1], settings, str(tmp_path)
    )

    def read_staging(table):
        return read_csv(
            spark, outputs.layers[schemas.STAGING][table], outputs.schemas[table]
        )

    assert values(
        read_staging(schemas.DAILY_FACT), "valor_cota", "patrimonio_liquido", "OBS"
    ) == [
        (1.5, 1000.5, "ação"),
        (2, 200, None),
        (3, 300, None),
        (4, 400, None),
    ]
    assert values(read_staging(schemas.HOLDINGS_FACT), "isin", "valor_mercado") == [
        (None, 3)
    ]
    missing = spark.read.parquet(f"{outputs.reports}/missing_files").filter(
        "file_month IS NULL"
    )
    assert values(missing, "file_name") == ["absent.xlsx"]

    no_workbook = refresh.ingest_window(
        *inputs, replace(JANUARY_SETTINGS, workbooks=[]), str(tmp_path)
    )
    assert set(values(no_workbook.quotes, "fonte")) == {"CVM"}


def test_run_without_daily_files_or_catalog_settings_writes_no_layers(inputs, tmp_path):
    with pytest.raises(ValueError, match="Incomplete"):
        refresh.run_full_refresh(*inputs, JANUARY_SETTINGS, str(tmp_path))
    with pytest.raises(ingest.IngestionError):
        refresh.export_local(*inputs, RunSettings(date(2020, 1, 1)), str(tmp_path))
    assert read_published_lines(tmp_path) == {}


def test_cli_exports_then_publishes(spark, tmp_path, capsys):
    (tmp_path / "landing/a").mkdir(parents=True)
    for path, content in FILES.items():
        (tmp_path / "landing" / path).write_bytes(content)
    (tmp_path / "registry.csv").write_text('nome,cnpj\n"Dois, FI",2\nUm,1\n')
    output_args = ["--output", str(tmp_path / "out")]
    source_args = [
        "--landing",
        str(tmp_path / "landing"),
        "--registry",
        str(tmp_path / "registry.csv"),
    ]

    (tmp_path / "landing/a/é 1+1.xlsx").write_bytes(FILES["a/quotes.xlsx"])
    run_args = ["--run-date", "2025-01-01", "--workbooks", "a/é 1+1.xlsx"]
    cli.main(["export-local", *source_args, *output_args, *run_args])
    outputs = json.loads(capsys.readouterr().out)
    with open(f"{outputs['documents']}/index.json", encoding="utf-8") as index_file:
        entries = json.load(index_file)["funds"]
    assert [(e["nome"], e["daily_records"]) for e in entries] == [
        ("Dois, FI", 1),
        ("Um", 3),
    ]

    with pytest.raises(SystemExit):
        cli.main(["publish", *output_args, "--staging-namespace", "cli_staging"])
    cli.main(
        [
            "publish",
            *output_args,
            "--staging-namespace",
            "cli_a",
            "--curated-namespace",
            "cli_b",
        ]
    )
    assert values(spark.table("cli_a.fato_cota_diaria"), "valor_cota") == [
        1,
        2,
        3,
        4,
        9,
    ]
