"""Tests for writing and reading the dashboard's JSON documents."""

import io
import json
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException, SparkRuntimeException

from lastro.operators import documents, skew
from lastro.operators.star import StarSchema
from lastro.plans import publish
from lastro.sinks import text_files
from lastro.sinks.text_files import write_text_files
from lastro.sources.documents import PublishedDocuments, read_fund_document, read_index
from lastro.sources.json_pieces import split_json
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_funds_df,
    make_holders_df,
    make_holdings_df,
    make_quotes_df,
    table,
    values,
)

FUND = "02345678000190"
IDLE = "11111111000111"
LARGE = "00000000000191"
FUND_NAME = 'Fundo "Ações"\n😀 \\ \N{LINE SEPARATOR}'
RUN_TIME = datetime(2025, 1, 1, 2, 0, 0, 999, timezone(timedelta(hours=-3)))
LARGE_DOCUMENT_DATES = [
    str(date(2020, 1, 1) + timedelta(days=offset)) for offset in range(900)
]
LINE_SCHEMA = "name string, section int, seq int, text string"
PARAMETRIZE_CHUNK_SIZE = pytest.mark.parametrize(
    "piece_bytes", [1 << 20, 100], ids=["whole", "in_pieces"]
)


def dashboard_facts(spark, fund_names):
    star = StarSchema(
        make_funds_df(
            spark,
            *({"cnpj": fund_id, "nome": name} for fund_id, name in fund_names.items()),
        ),
        make_quotes_df(
            spark,
            (FUND, "2024-06-02", 1.05, 1050000, 102),
            (FUND, "2024-06-01", 1.00, 1000000, 100),
            ("999", "2024-06-01", 1, 1),
            *(
                (LARGE, day, 1e300 if day > "2021" else 1e-300, 1)
                for day in LARGE_DOCUMENT_DATES
            ),
        ),
        make_holdings_df(
            spark,
            (FUND, "2024-07-01", "Títulos", "Tesouro", "BRTEST100001", 750000),
            (FUND, "2024-07-01", None, '"isin":', "", 450000),
            (IDLE, None, "Undated", "E", "X", 1),
        ),
        make_holders_df(spark, (FUND, "2024-07-01", 110, None)),
    )
    return star.for_dashboard()


def export_test_documents(spark, folder, *fund_ids):
    star = dashboard_facts(spark, dict.fromkeys(fund_ids, FUND_NAME))
    publish.export_documents(star, str(folder), RUN_TIME)


def read_folder_contents(folder):
    files = (path for path in folder.rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in files}


def load(path):
    return json.loads(path.read_text("utf-8"), parse_constant=pytest.fail)


def with_scan_counter(df):
    """Return an instrumented ``df`` and a function reporting how many times it was scanned."""
    row_count = df.count()
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / row_count


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("site") / "é 100%+"
    export_test_documents(spark, folder, IDLE, FUND, LARGE)
    return folder


def test_document_contains_all_sections(site):
    document = load(site / f"funds/{FUND}.json")
    latest = {"data": "2024-06-02", "valor_cota": 1.05, "patrimonio_liquido": 1050000}
    latest["numero_cotistas"] = 102
    bond = {"emissor": "Tesouro", "isin": "BRTEST100001", "tipo_ativo": "Títulos"}
    bond |= {"valor_mercado": 750000, "percentual": 62.5}
    assert (
        document["metadata"]["nome"] == FUND_NAME
        and document["metadata"]["gestora"] is None
    )
    assert document["latest_snapshot"] == latest
    assert document["series"]["daily"][1] == {**latest, "retorno_pct": 5}
    assert document["series"]["cotistas"][0]["patrimonio_liquido"] == 0
    assert document["latest_cotistas"]["patrimonio_liquido"] is None
    assert {"data": "2024-07-01", **bond} in document["series"]["carteira_por_ativo"]
    by_type = document["series"]["carteira_por_tipo"]
    shares = {row["tipo_ativo"]: row["percentual"] for row in by_type}
    assert shares == {None: 37.5, "Títulos": 62.5}
    holdings = document["latest_holdings"]
    assert (holdings["data"], holdings["total"]) == ("2024-07-01", 1200000)
    assert holdings["top"][0] == bond
    assert "Ações" in (site / f"funds/{FUND}.json").read_text("utf-8")


def test_fund_without_facts_gets_default_values(site):
    document = load(site / f"funds/{IDLE}.json")
    assert list(document["series"].values()) == [[]] * 4
    assert document["latest_snapshot"] is document["latest_cotistas"] is None
    assert document["latest_holdings"] == {"data": None, "total": 0, "top": []}


def test_overflowing_return_is_null(site):
    daily = load(site / f"funds/{LARGE}.json")["series"]["daily"]
    assert [row["data"] for row in daily] == LARGE_DOCUMENT_DATES
    assert {row["retorno_pct"] for row in daily} == {0, None}


def test_index_follows_registry_order_and_no_extra_files_are_written(site):
    index = load(site / "index.json")
    assert index["generated_at"] == "2025-01-01T05:00:00Z"
    counts = [
        (e["cnpj"], e["daily_records"], e["has_carteira"]) for e in index["funds"]
    ]
    assert counts == [(IDLE, 0, False), (FUND, 2, True), (LARGE, 900, False)]
    written_paths = {str(path.relative_to(site)) for path in site.rglob("*")}
    assert written_paths == {
        "index.json",
        "funds",
        *(e["dataset_path"] for e in index["funds"]),
    }


def test_export_is_byte_identical_with_many_partitions(
    spark, site, tmp_path, many_partitions
):
    (tmp_path / "funds").mkdir()
    (tmp_path / f"funds/{LARGE}.json").write_text("from an earlier run")
    export_test_documents(spark, tmp_path, IDLE, FUND, LARGE)
    for path in site.rglob("*.json"):
        assert (tmp_path / path.relative_to(site)).read_bytes() == path.read_bytes()


def test_empty_registry_produces_empty_index(spark, tmp_path):
    export_test_documents(spark, tmp_path)
    assert load(tmp_path / "index.json")["funds"] == []
    assert PublishedDocuments.read(spark, str(tmp_path)).records().isEmpty()


def test_failed_write_preserves_existing_file_and_leaves_no_temp_files(spark, tmp_path):
    (tmp_path / "a.json").write_text("earlier")
    lines_df = table(spark, LINE_SCHEMA, ("a.json", 0, 0, "["), ("a.json", 1, 0, None))
    with pytest.raises(PythonException):
        write_text_files(
            lines_df, lines_df.text, ["seq"], str(tmp_path), str(tmp_path), 1
        )
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "a.json": "earlier"
    }


def test_task_retries_do_not_duplicate_output(
    spark, tmp_path, many_partitions, configure, monkeypatch
):
    if "," not in spark.sparkContext.master:
        pytest.skip("needs a session that retries tasks")
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    original_separator = text_files._separator

    def flaky_separator(previous_section, section):
        if previous_section == 1 and TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up lost executor")
        return original_separator(previous_section, section)

    monkeypatch.setattr(text_files, "_separator", flaky_separator)
    element_rows = [("a.json", 1, i, str(i)) for i in range(500)]
    lines_df = table(
        spark, LINE_SCHEMA, ("a.json", 0, 0, "["), ("a.json", 2, 0, "]"), *element_rows
    )
    write_text_files(
        lines_df,
        lines_df.text,
        ["seq"],
        str(tmp_path),
        str(tmp_path),
        closing_section=2,
    )
    assert {path.name: load(path) for path in tmp_path.iterdir()} == {
        "a.json": list(range(500))
    }


@PARAMETRIZE_CHUNK_SIZE
def test_round_trip_preserves_all_records(spark, site, piece_bytes):
    published = PublishedDocuments.read(spark, str(site), piece_bytes)
    records_df = published.records()
    expected = [
        (
            fund_id,
            series,
            date.fromisoformat(row["data"]),
            *map(row.get, records_df.columns[3:]),
        )
        for fund_id in (FUND, LARGE)
        for series, rows in load(site / f"funds/{fund_id}.json")["series"].items()
        for row in rows
    ]
    assert_same_rows(records_df, expected)
    overviews_df = published.overviews()
    assert values(
        overviews_df, "metadata.nome", "lengths.daily", "latest_holdings.total"
    ) == [
        (FUND_NAME, 0, 0),
        (FUND_NAME, 2, 1200000),
        (FUND_NAME, 900, 0),
    ]
    assert published.problems().isEmpty()


@PARAMETRIZE_CHUNK_SIZE
def test_missing_and_corrupt_documents_are_reported(spark, site, tmp_path, piece_bytes):
    # Simulate one missing document, one truncated document and one that is not in the index.
    (tmp_path / "funds").mkdir()
    (tmp_path / "index.json").write_bytes((site / "index.json").read_bytes())
    (tmp_path / f"funds/{IDLE}.json").write_bytes(
        (site / f"funds/{IDLE}.json").read_bytes()
    )
    (tmp_path / "funds/5.json").write_bytes((site / f"funds/{FUND}.json").read_bytes())
    lines = (site / f"funds/{LARGE}.json").read_bytes().split(b"\n")
    (tmp_path / f"funds/{LARGE}.json").write_bytes(b"\n".join(lines[:50]))
    published = PublishedDocuments.read(spark, str(tmp_path), piece_bytes)
    problems = values(published.problems(), "cnpj", "reason")
    assert problems == [(LARGE, "unreadable"), (FUND, "missing")]
    assert published.records().isEmpty()


def test_small_documents_are_flattened_without_shuffle(spark, tmp_path, configure):
    export_test_documents(spark, tmp_path, FUND, *map(str, range(1000, 2500)))
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    records_df = PublishedDocuments.read(spark, str(tmp_path)).stored().records()
    assert "Exchange hashpartitioning" not in get_executed_plan(records_df)
    assert values(records_df, "cnpj") == [FUND] * 7


@PARAMETRIZE_CHUNK_SIZE
def test_duplicate_index_entry_yields_duplicate_records(
    spark, site, tmp_path, piece_bytes
):
    (tmp_path / "a.json").write_bytes((site / f"funds/{FUND}.json").read_bytes())
    (tmp_path / "index.json").write_text(
        json.dumps({"funds": [{"dataset_path": "a.json"}] * 2})
    )
    records_df = PublishedDocuments.read(spark, str(tmp_path), piece_bytes).records()
    assert values(records_df, "cnpj") == [FUND] * 14


def test_problems_and_records_share_one_index_scan(spark, site):
    materialized = PublishedDocuments.read(spark, str(site)).stored()
    (index_df, index_scans), (chunks_df, chunk_scans) = with_scan_counter(
        materialized.index
    ), with_scan_counter(materialized.pieces)
    published = PublishedDocuments(index_df, chunks_df)
    assert (published.problems().count(), published.records().count()) == (0, 907)
    assert (index_scans(), chunk_scans()) == (1, 2)


@PARAMETRIZE_CHUNK_SIZE
def test_null_and_duplicate_index_entries_are_preserved(
    spark, site, tmp_path, piece_bytes
):
    # Simulate a badly edited index and a truncated document.
    document = (site / f"funds/{FUND}.json").read_bytes()
    (tmp_path / "whole.json").write_bytes(document)
    (tmp_path / "cut.json").write_bytes(document[:-5])
    (tmp_path / "empty.json").touch()
    paths = [None, "cut.json", "empty.json", "whole.json"]
    fund_ids = [None, "1", "1"]
    entries = [
        {"cnpj": fund_id, "dataset_path": path}
        for path in paths
        for fund_id in fund_ids
    ]
    (tmp_path / "index.json").write_text(json.dumps({"funds": entries}))
    published = PublishedDocuments.read(spark, str(tmp_path), piece_bytes).stored()
    reasons = zip(paths, ["missing", "unreadable", "missing"])
    expected = [
        (path, fund_id, reason) for path, reason in reasons for fund_id in fund_ids
    ]
    assert values(published.problems(), "dataset_path", "cnpj", "reason") == expected
    assert values(published.records(), "cnpj") == [FUND] * 21


def test_missing_or_malformed_index_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_index(spark, str(tmp_path))
    (tmp_path / "index.json").write_text('{"funds": [')
    with pytest.raises(SparkRuntimeException, match="malformed"):
        read_index(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "layout", [{}, {"sort_keys": True, "indent": 2}, {"separators": ",:"}]
)
@pytest.mark.parametrize("piece_bytes", [1, 37, 400])
def test_json_chunks_reassemble_regardless_of_formatting(layout, piece_bytes):
    special_strings = ['"],[{', "\\", '\\"', "é😀,", ""]
    records = [
        {"n": n, "text": special_strings[n % 5], "inner": [n, [n, {}]]}
        for n in range(60)
    ]
    series = {"z[": records, "empty": [], "a": records[:7]}
    document = {
        "metadata": {"nome": "series"},
        "series": series,
        "latest": {"top": records[:3]},
    }
    stream = io.BytesIO(json.dumps(document, ensure_ascii=False, **layout).encode())
    chunks = [json.loads(chunk) for chunk in split_json(stream, "series", piece_bytes)]
    merged = {"series": {}}
    for chunk in chunks:
        for name, elements in chunk.pop("series", {}).items():
            merged["series"].setdefault(name, []).extend(elements)
        merged |= chunk
    assert merged == document and len(chunks) > 4


def test_large_sorted_and_indented_document_is_read_in_full(spark, site, tmp_path):
    document = load(site / f"funds/{LARGE}.json")
    document["series"]["daily"] *= 150
    (tmp_path / "funds").mkdir()
    text = json.dumps(document, sort_keys=True, indent=2)
    assert (tmp_path / f"funds/{LARGE}.json").write_text(text) > 20 << 20
    (tmp_path / "index.json").write_bytes((site / "index.json").read_bytes())
    assert PublishedDocuments.read(spark, str(tmp_path)).records().count() == 900 * 150


@PARAMETRIZE_CHUNK_SIZE
def test_single_fund_document_is_read_without_index(spark, site, tmp_path, piece_bytes):
    (tmp_path / "funds").mkdir()
    (tmp_path / f"funds/{FUND}.json").write_bytes(
        (site / f"funds/{FUND}.json").read_bytes()
    )
    records_df = read_fund_document(spark, str(tmp_path), FUND, piece_bytes)
    assert set(values(records_df, "cnpj")) == {FUND}
    rows = values(
        records_df, "section", "rank_no", "record_date", "nome", "isin", "total"
    )
    assert [
        row for row in rows if row[0].startswith(("latest_h", "metadata", "top"))
    ] == [
        ("latest_holdings", None, "2024-07-01", None, None, 1200000),
        ("metadata", None, None, FUND_NAME, None, None),
        ("top", 1, None, None, "BRTEST100001", None),
        ("top", 2, None, None, "", None),
    ]
    assert len(rows) == 4 + 2 + 2 + 1 + 2 + 2


def test_unreadable_or_missing_fund_document_is_logged(spark, site, tmp_path, caplog):
    (tmp_path / "funds").mkdir()
    # Simulate a truncated document.
    (tmp_path / "funds/1.json").write_bytes(
        (site / f"funds/{LARGE}.json").read_bytes()[:-5]
    )
    assert read_fund_document(spark, str(tmp_path), "1", 1000).isEmpty()
    assert read_fund_document(spark, str(tmp_path / "absent"), "2").isEmpty()
    assert "1.json is unreadable" in caplog.text and "2.json is missing" in caplog.text


def test_registry_change_updates_only_affected_funds(spark, tmp_path, monkeypatch):
    def simulate_crash(*_):
        raise OSError("a made-up crash")

    incremental_dir = tmp_path / "used"
    full_export_dir = tmp_path / "clean"
    export_test_documents(spark, incremental_dir, "5", IDLE, LARGE)
    (incremental_dir / "funds/7.json").write_text("not the job's own")
    removed_document = (incremental_dir / "funds/5.json").read_bytes()
    original_stat = (incremental_dir / f"funds/{IDLE}.json").stat()
    star = dashboard_facts(spark, {FUND: FUND_NAME, LARGE: None, IDLE: FUND_NAME})
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(publish, "write_index", simulate_crash)
        publish.apply_registry_changes(star, str(incremental_dir), RUN_TIME)
    changes = dict(
        values(publish.apply_registry_changes(star, str(incremental_dir), RUN_TIME))
    )
    publish.export_documents(star, str(full_export_dir), RUN_TIME)

    assert changes == {
        "5": "removed",
        FUND: "added",
        LARGE: "changed",
        IDLE: "unchanged",
    }
    assert read_folder_contents(incremental_dir) == read_folder_contents(
        full_export_dir
    ) | {"funds/7.json": b"not the job's own"}
    assert (
        incremental_dir / f"funds/{IDLE}.json"
    ).stat().st_mtime_ns == original_stat.st_mtime_ns
    assert list(read_folder_contents(tmp_path / "used.work").values()) == [
        removed_document
    ]


@pytest.mark.parametrize(
    "job, passes",
    [
        (publish.export_documents, (2, 2, 4)),
        (publish.apply_registry_changes, (2, 2, 2)),
    ],
)
def test_sections_share_fact_table_scans(spark, tmp_path, job, passes):
    (tmp_path / "index.json").write_text('{"funds": []}')
    star = dashboard_facts(spark, {FUND: FUND_NAME, IDLE: FUND_NAME}).stored()
    facts = {
        name: with_scan_counter(getattr(star, name))
        for name in ("quotes", "holders", "holdings")
    }
    job(
        replace(star, **{name: df for name, (df, _) in facts.items()}),
        str(tmp_path),
        RUN_TIME,
    )
    assert tuple(get_scan_count() for _, get_scan_count in facts.values()) == passes


def test_summary_matches_facts_with_null_duplicate_and_undated_rows(spark):
    position = FUND, "2024-07-01", None, None, None, 5
    star = StarSchema(
        make_funds_df(spark, FUND, FUND, IDLE, LARGE),
        make_quotes_df(
            spark,
            *[(FUND, "2024-06-01", 1, 2)] * 2,
            (IDLE,),
            (None, "2024-06-01", 1, 1),
        ),
        make_holdings_df(
            spark, position, position, (IDLE,), (None, "2024-07-01", "A", "E", "X", 1)
        ),
        make_holders_df(
            spark, *[(FUND, None, 3, None)] * 2, (None, "2024-07-01", 1, 1)
        ),
    )
    summary = documents.summarize_facts(star)
    expected_df = documents.build_index_entries(star)
    assert values(summary.entries, *expected_df.columns) == values(expected_df)
    counts = values(
        summary.entries, "cnpj", "daily_records", "cotistas_records", "has_carteira"
    )
    assert counts == [(LARGE, 0, 0, False), (FUND, 2, 2, True), (IDLE, 1, 0, True)]
    series_from_summary = documents.build_series_records(star, summary)
    for name, records_df in documents.build_series_records(star).items():
        assert sorted(map(str, series_from_summary[name].collect())) == sorted(
            map(str, records_df.collect())
        )


def test_skewed_fund_in_summary_uses_range_partitioned_row_numbers(spark):
    star = dashboard_facts(spark, {FUND: FUND_NAME})
    star = replace(star, quotes=star.quotes.crossJoin(spark.range(skew.MAX_GROUP_ROWS)))
    daily_df = documents.build_series_records(star, documents.summarize_facts(star))[
        "daily"
    ]
    seq_stats_df = daily_df.selectExpr("count(DISTINCT seq)", "max(seq)")
    assert "_piece" in get_executed_plan(seq_stats_df)
    assert values(seq_stats_df) == [(2 * skew.MAX_GROUP_ROWS,) * 2]
