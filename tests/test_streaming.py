"""Streaming results match batch results across micro-batch boundaries, restarts and replays."""

import pytest
from pyspark.errors import StreamingQueryException

from lastro import schemas, storage
from lastro.sources.tables import stream_table
from lastro.streaming import jobs
from tests.landed import make_daily_archive, make_landed_files_df
from tests.support import make_funds_df, make_raw_lines_df, values

JAN = "2024-01-31"
FEB = "2024-02-29"
MAR = "2024-03-31"


class Inbox:
    """Streaming source directory for one input table; each append becomes one micro-batch."""

    def __init__(self, spark, base_dir, table):
        self.spark = spark
        self.path = base_dir / table
        self.table = table
        self.path.mkdir()

    def add(self, df):
        df.coalesce(1).write.parquet(str(self.path), mode="append")

    def add_quotes(self, *quotes):
        columns = ("line_id", "cnpj_fundo", "dt_comptc", "vl_quota")
        records = (dict(zip(columns, quote), vl_patrim_liq="10") for quote in quotes)
        self.add(make_raw_lines_df(self.spark, self.table, *records))

    def stream(self):
        return stream_table(self.spark, str(self.path), self.table, files_per_batch=1)


@pytest.fixture
def daily(spark, tmp_path):
    return Inbox(spark, tmp_path, schemas.DAILY_LINES)


@pytest.fixture
def funds(spark):
    return make_funds_df(spark, {"cnpj": "1", "categoria_cvm": "A"}, "2")


@pytest.fixture
def crash(monkeypatch):
    """Return a runner that fails a query after a batch is written but before Spark commits it."""

    def run_with_failure(start_query, module=storage, writer_name="create_text"):
        original_write = getattr(module, writer_name)

        def write_then_fail(*args):
            original_write(*args)
            raise OSError("a made-up crash")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(module, writer_name, write_then_fail)
            start_query().awaitTermination()

    return run_with_failure


def test_archives_are_appended_exactly_once_and_invalid_ones_reported(
    spark, tmp_path, funds, crash
):
    inbox = Inbox(spark, tmp_path, schemas.LANDED_FILES)
    job = jobs.DailyArchiveStream(spark, str(tmp_path / "job"))
    archive = make_daily_archive(
        f"1;{JAN};1;1", f"1;{JAN};1;1", f"9;{JAN};2;1", f"1;{JAN};0;1"
    )
    january_files = {
        "inf_diario_fi_202401.zip": archive,
        "inf_diario_fim_202401.zip": b"",
    }
    inbox.add(make_landed_files_df(spark, january_files))
    crash(lambda: job.start(inbox.stream(), funds), jobs, "write_parquet")
    inbox.add(make_landed_files_df(spark, {"notes.txt": b"no archive"}))
    inbox.add(
        make_landed_files_df(
            spark, {"inf_diario_fi_202001.zip": make_daily_archive("2;2020-01-02;3;1")}
        )
    )
    job.start(inbox.stream(), funds).awaitTermination()
    assert values(job.read(), "cnpj", "valor_cota") == [("1", 1), ("1", 1), ("2", 3)]
    assert values(job.skipped_files(), "file_path") == ["inf_diario_fim_202401.zip"]


def test_curated_aggregates_include_late_data_and_ignore_replays(
    spark, tmp_path, daily, funds, crash
):
    job = jobs.CuratedStream(spark, str(tmp_path / "job"), "categoria_cvm")
    daily.add_quotes((1, "1", JAN, "1"), (2, "2", MAR, "5"), (3, "9", MAR, "7"))
    crash(lambda: job.start(daily.stream(), funds))
    daily.add_quotes((4, "1", JAN, "3"), (5, "1", JAN, "junk"))
    job.start(daily.stream(), funds).awaitTermination()
    assert values(job.read().drop("new_quotes")) == [
        (JAN, "A", 2, 20, 2),
        (MAR, None, 5, 10, 1),
    ]


def test_late_data_does_not_overwrite_newer_snapshot_rows(
    spark, tmp_path, daily, crash
):
    job = jobs.SnapshotStream(spark, str(tmp_path / "job"))
    daily.add_quotes((5, "1", FEB, "1"), (6, "9", FEB, "2"), (7, "", FEB, "3"))
    crash(lambda: job.start(daily.stream()))
    daily.add_quotes((8, "1", JAN, "4"), (1, "1", FEB, "5"), (9, "9", FEB, "6"))
    job.start(daily.stream()).awaitTermination()
    assert values(job.read(), "cnpj", "valor_cota", "lines_seen") == [
        ("1", 1, 3),
        ("9", 6, 2),
    ]


def test_snapshot_batch_writes_only_updated_funds_until_compaction(
    spark, tmp_path, daily
):
    job = jobs.SnapshotStream(spark, str(tmp_path / "job"), compact_every=3)

    def run_batch_and_collect(*quotes):
        daily.add_quotes(*quotes)
        job.start(daily.stream()).awaitTermination()
        return values(job.table.read(), "batch", "cnpj")

    assert run_batch_and_collect((1, "1", JAN, "1"), (2, "2", JAN, "2")) == [
        (0, "1"),
        (0, "2"),
    ]
    assert run_batch_and_collect((3, "1", FEB, "3")) == [(0, "1"), (0, "2"), (1, "1")]
    assert run_batch_and_collect((4, "3", FEB, "4")) == [(2, "1"), (2, "2"), (2, "3")]
    assert values(job.read(), "cnpj", "valor_cota") == [("1", 3), ("2", 2), ("3", 4)]
    assert job.table.deliveries() == ["2"]


def test_returns_are_recomputed_after_restart(spark, tmp_path, daily, funds, crash):
    job = jobs.ReturnsStream(spark, str(tmp_path / "job"))
    daily.add_quotes((1, "1", JAN, "1"), (2, "1", MAR, "4"), (3, "9", MAR, "4"))
    crash(lambda: job.start(daily.stream(), funds))
    daily.add_quotes((4, "1", FEB, "8"), (5, "1", FEB, "2"))
    job.start(daily.stream(), funds).awaitTermination()
    assert values(job.read()) == [
        ("1", JAN, 1, None, 0),
        ("1", FEB, 2, JAN, 100),
        ("1", MAR, 4, FEB, 100),
    ]


def test_holders_join_is_independent_of_arrival_order(spark, tmp_path, funds):
    profiles = Inbox(spark, tmp_path, schemas.PROFILE_LINES)
    net_assets = Inbox(spark, tmp_path, schemas.NET_ASSET_LINES)
    job = jobs.HoldersStream(spark, str(tmp_path / "job"))

    def add_batch(inbox, *rows):
        columns = (
            "cnpj_fundo",
            "file_name",
            "nr_cotst_pj" if inbox is profiles else "vl_patrim_liq",
        )
        records = (dict(zip(columns, row), dt_comptc=JAN) for row in rows)
        inbox.add(make_raw_lines_df(spark, inbox.table, *records))

    def run_and_collect():
        job.start(profiles.stream(), net_assets.stream(), funds).awaitTermination()
        return values(job.read().drop("data_referencia"))

    add_batch(profiles, ("1", "p", "3"), ("9", "p", "3"))
    add_batch(net_assets, ("2", "a", "20"))
    assert run_and_collect() == [("1", None, 3, None)]
    add_batch(net_assets, ("1", "a", "10"), ("1", "b", "11"))
    add_batch(net_assets, ("1", "a", "5"))
    add_batch(profiles, ("2", "p", "0"), ("1", "q", "4"))
    assert run_and_collect() == [
        ("1", "a", 7, 15),
        ("1", "b", 7, 11),
        ("2", "a", 0, 20),
    ]


def test_resume_fails_when_checkpoint_is_missing(spark, tmp_path, daily):
    (tmp_path / "job/commits").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="no checkpoint"):
        jobs.SnapshotStream(spark, str(tmp_path / "job")).start(daily.stream())
