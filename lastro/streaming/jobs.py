"""Streaming jobs that incrementally update tables.

Filings can arrive months late and must still be processed, so no job sets a watermark. Each job
stores its table and checkpoint under one folder. Writes are idempotent: a micro-batch replayed
after a restart is recognised by its id, so input is neither lost nor duplicated.

By default ``start`` processes all available input and stops. Pass trigger options such as
``processingTime="10 minutes"`` to keep a job running.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from lastro import schemas
from lastro.operators import conform, facts
from lastro.operators.dimensions import filter_registered_funds
from lastro.plans.incremental import CuratedTable, HoldersTable, ReturnsTable
from lastro.sinks.datasets import write_parquet, write_report
from lastro.sinks.merged_table import MergedTable
from lastro.sources import landing
from lastro.sources.filings import Filings
from lastro.storage import job_scratch, list_names


class DailyArchiveStream:
    """Appends registered funds' valid quotes to the daily fact table as archives land."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.fact = f"{folder}/table"
        self.skipped = f"{folder}/skipped"

    def start(self, files: DataFrame, funds: DataFrame, **trigger) -> StreamingQuery:
        """Start a query on a stream of landed files. Unreadable files are recorded and skipped."""

        def append_batch(batch_df: DataFrame, batch_id: str) -> None:
            with job_scratch():
                filings = Filings.unpack(batch_df, landing.DAILY)
                lines = conform.daily_filings(
                    filings.lines(schemas.DAILY_LINES), "file_path"
                )
                # Each batch overwrites its own partition of each table, so replays are idempotent.
                partition = f"batch={batch_id}"
                write_parquet(
                    facts.daily_fact(lines, None, funds), f"{self.fact}/{partition}"
                )
                write_report(
                    filings.problems(),
                    f"{self.skipped}/{partition}",
                    "Unreadable files",
                )

        return _start_query(files, self.folder, append_batch, trigger)

    def read(self) -> DataFrame:
        """Read the daily fact table."""
        return self.spark.read.parquet(self.fact).drop("batch")

    def skipped_files(self) -> DataFrame:
        """Return the path and skip reason of each file skipped so far."""
        return self.spark.read.parquet(self.skipped).select("file_path", "reason")


class _StreamingTableMixin:
    """Configures a table to track only its last batch, the only one that a stream can replay."""

    def __init__(self, *args) -> None:
        super().__init__(*args)
        self.table = replace(self.table, is_streamed=True)


class CuratedStream(_StreamingTableMixin, CuratedTable):
    """Maintains daily mean NAV and total net assets, grouped by one fund attribute."""

    def start(self, lines: DataFrame, funds: DataFrame, **trigger) -> StreamingQuery:
        """Start a query on a stream of raw daily lines."""

        def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
            self.merge(batch_id, batch_df, funds, registered_only=True)

        quotes = facts.filter_valid_quotes(conform.daily_filings(lines)).select(
            *schemas.FUND_DAY_KEY, "valor_cota", "patrimonio_liquido"
        )
        return _start_query(quotes, self.table.path, merge_batch, trigger)


class ReturnsStream(_StreamingTableMixin, ReturnsTable):
    """Maintains registered funds' daily returns, recomputing them for late or corrected quotes."""

    def start(self, lines: DataFrame, funds: DataFrame, **trigger) -> StreamingQuery:
        """Start a query on a stream of raw daily lines."""

        def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
            self.merge(batch_id, batch_df, funds)

        quotes = facts.filter_valid_quotes(
            conform.daily_filings(lines, "line_id")
        ).select(*schemas.FUND_DAY_KEY, "line_id", "valor_cota")
        return _start_query(quotes, self.table.path, merge_batch, trigger)


class HoldersStream(_StreamingTableMixin, HoldersTable):
    """Joins holder profiles with net assets as the two filings arrive independently."""

    def start(
        self, profiles: DataFrame, net_assets: DataFrame, funds: DataFrame, **trigger
    ) -> StreamingQuery:
        """Start a single query on both streams of raw lines so that they share a checkpoint."""

        def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
            self.merge(batch_id, filter_registered_funds(batch_df, funds))

        valid_profiles = facts.filter_valid_profiles(
            conform.conform_holder_profiles(profiles)
        )
        valid_net_assets = facts.filter_valid_net_assets(
            conform.net_asset_lines(net_assets, "file_name")
        )
        lines = valid_profiles.unionByName(valid_net_assets, allowMissingColumns=True)
        return _start_query(lines, self.table.path, merge_batch, trigger)


class SnapshotStream:
    """Maintains each fund's latest valid quote, using one small row of state per fund.

    Each batch writes only the changed funds, and reads deduplicate to the latest row per fund.
    Every ``compact_every`` batches, the table is compacted to remove superseded rows.
    """

    SCHEMA = (
        "cnpj string, data_cotacao date, line_id bigint, valor_cota double, "
        "patrimonio_liquido double, numero_cotistas bigint, lines_seen bigint, batch bigint"
    )

    def __init__(
        self, spark: SparkSession, folder: str, compact_every: int = 32
    ) -> None:
        self.table = MergedTable(
            spark, folder, self.SCHEMA, col("batch"), is_streamed=True
        )
        self.compact_every = compact_every

    def start(self, lines: DataFrame, **trigger) -> StreamingQuery:
        """Start a query on a stream of raw daily lines."""
        quote = struct(
            "data_cotacao",
            "line_id",
            "valor_cota",
            "patrimonio_liquido",
            "numero_cotistas",
        )
        changed_funds = (
            facts.filter_valid_quotes_with_id(conform.daily_filings(lines, "line_id"))
            .groupBy("cnpj")
            .agg(F.max(quote).alias("latest"), count("*").alias("lines_seen"))
            .select("cnpj", "latest.*", "lines_seen")
        )

        def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
            batch_col = lit(int(batch_id)).cast("bigint")

            def merge_snapshots(existing: DataFrame, updates: DataFrame) -> DataFrame:
                return self._latest(existing.unionByName(updates)).withColumn(
                    "batch", batch_col
                )

            changes = batch_df.withColumn("batch", batch_col)
            should_compact = (int(batch_id) + 1) % self.compact_every == 0
            if not self.table.merge(
                batch_id, changes, merge_snapshots, whole_table=should_compact
            ):
                # The batch is already committed, but Spark must evaluate it to save its state.
                batch_df.write.format("noop").mode("append").save()

        return _start_query(changed_funds, self.table.path, upsert_batch, trigger)

    def read(self) -> DataFrame:
        """Return the latest snapshot for each fund."""
        return self._latest(self.table.read())

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        snapshot = max_by(struct(*df.drop("cnpj", "batch").columns), "batch")
        return (
            df.groupBy("cnpj").agg(snapshot.alias("latest")).select("cnpj", "latest.*")
        )


def _start_query(
    df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, str], None],
    trigger: dict,
) -> StreamingQuery:
    existing_names = list_names(df.sparkSession, folder)
    if existing_names and "checkpoint" not in existing_names:
        # Batch ids would restart from 0, and new input would be mistaken for a replay.
        raise FileNotFoundError(
            f"{folder} has output but no checkpoint; start in a new folder."
        )
    return (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(lambda batch_df, batch_id: process_batch(batch_df, str(batch_id)))
        .start()
    )
