"""Incremental merges are order-independent, idempotent and recoverable after an interruption."""

from itertools import permutations

import pytest

from lastro import storage
from lastro.plans.incremental import (
    CuratedTable,
    HoldingsTable,
    QuoteTable,
    ReturnsTable,
)
from lastro.sinks.merged_table import MergedTable
from tests.support import make_funds_df, make_holdings_df, make_quotes_df, values

JAN = "2024-01-31"
FEB = "2024-02-29"
MAR = "2024-03-31"
QUOTE_BATCHES = {
    "a": [
        ("1", JAN, 9, 9, None, "B3"),
        ("1", FEB, 2, 5, None, "B3"),
        ("", JAN, 1, 1, None, "B3"),
    ],
    "b": [("1", JAN, 3, 3, 0, "CVM", 1), ("1", FEB, 2, 6, None, "B3")],
    "c": [("1", JAN, 1, 1, 0, "CVM", 2)],
}


@pytest.mark.parametrize("order", list(permutations(QUOTE_BATCHES))[::2], ids="".join)
def test_upserts_are_order_independent_and_idempotent(spark, tmp_path, order):
    target = QuoteTable(spark, str(tmp_path))
    for batch_id in order:
        assert target.merge(batch_id, make_quotes_df(spark, *QUOTE_BATCHES[batch_id]))
    assert not target.merge("b", make_quotes_df(spark, *QUOTE_BATCHES["b"]))
    assert target.merge(
        "b under another id", make_quotes_df(spark, *QUOTE_BATCHES["b"])
    )
    assert values(target.read(), "data_cotacao", "line_id", "patrimonio_liquido") == [
        (JAN, 2, 1),
        (FEB, None, 6),
    ]


def test_interrupted_merge_preserves_data_and_retry_applies_once(
    spark, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    target = CuratedTable(spark, str(tmp_path), "gestora")
    funds = make_funds_df(spark, "1")
    quotes = make_quotes_df(spark, ("1", JAN, 1, 10))
    target.merge("first", quotes, funds)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage, "create_text", raise_interrupt)
        target.merge("second", quotes, funds)
    assert values(target.read(), "patrimonio_liquido") == [10]

    reopened = CuratedTable(spark, str(tmp_path), "gestora")
    reopened.merge("second", quotes, funds)
    assert values(reopened.read(), "patrimonio_liquido") == [20]
    assert len(reopened.table.unused_folders()) == 2


def test_merge_rewrites_only_affected_month_partitions(spark, tmp_path):
    target = CuratedTable(spark, str(tmp_path), "gestora")
    funds = make_funds_df(spark, {"cnpj": "1", "gestora": "G"})
    assert target.read().isEmpty()
    target.merge("empty", make_quotes_df(spark), funds)
    target.merge(
        "history", make_quotes_df(spark, ("1", JAN, 1, 10), ("9", FEB, 2, 20)), funds
    )
    february_files = {path for path in target.read().inputFiles() if "202402" in path}
    for _ in range(2):
        target.merge(
            "late", make_quotes_df(spark, ("1", JAN, 4, 5), ("1", JAN, 4, 5)), funds
        )
    assert february_files and february_files < set(target.read().inputFiles())
    assert values(target.read()) == [(JAN, "G", 3, 20, 3, 2), (FEB, None, 2, 20, 1, 0)]


def test_enriched_quotes_merge_without_registry(spark, tmp_path):
    target = CuratedTable(spark, str(tmp_path), "gestora")
    quotes = make_quotes_df(spark, ("1", JAN, 1, 10), ("2", JAN, 3, 5))
    target.merge("history", quotes.selectExpr("*", "'G' AS gestora"))
    assert values(target.read()) == [(JAN, "G", 2, 15, 2, 2)]


@pytest.mark.parametrize(
    "order", [["old", "new", "old"], ["new", "old", "new"]], ids="-".join
)
def test_refiled_portfolio_replaces_all_previous_positions(spark, tmp_path, order):
    archives = {
        "old": [("1", "KEPT", 1, "a"), ("1", "SOLD", 2, "a"), ("2", "KEPT", 3, "a")],
        "new": [("1", "KEPT", 4, "b")],
    }
    target = HoldingsTable(spark, str(tmp_path))
    for batch_id, name in enumerate(order):
        positions = ((cnpj, JAN, "T", "E", *rest) for cnpj, *rest in archives[name])
        target.merge(str(batch_id), make_holdings_df(spark, *positions))
    actual = values(target.read(), "cnpj", "isin", "valor_mercado")
    assert actual == [("1", "KEPT", 4), ("2", "KEPT", 3)]


def test_late_and_corrected_quotes_update_next_return(spark, tmp_path):
    target = ReturnsTable(spark, str(tmp_path))

    def upsert(*quotes):
        rows = (("1", day, nav, 1, 0, "CVM", line_id) for line_id, day, nav in quotes)
        target.merge(str(quotes), make_quotes_df(spark, *rows))
        return values(target.read(), "data_cotacao", "previous_date", "retorno_pct")

    assert upsert((5, FEB, 2), (6, "2025-06-30", 4)) == [
        (FEB, None, 0),
        ("2025-06-30", FEB, 100),
    ]
    assert upsert((7, JAN, 1))[:2] == [(JAN, None, 0), (FEB, JAN, 100)]
    assert upsert((8, MAR, 8))[1:] == [
        (FEB, JAN, 100),
        (MAR, FEB, 300),
        ("2025-06-30", MAR, -50),
    ]
    assert upsert((9, FEB, 4), (1, MAR, 99))[1:3] == [(FEB, JAN, 300), (MAR, FEB, 100)]


def test_returns_merge_reads_only_affected_and_adjacent_partitions(
    spark, tmp_path, monkeypatch
):
    target = ReturnsTable(spark, str(tmp_path))
    months_read = set()
    real_read = MergedTable._read
    history = [("1", f"2024-{month:02d}-15", 1) for month in (1, 2, 6, 10, 11)]
    history += [("2", f"2024-{month:02d}-15", 1) for month in range(1, 13)]
    target.merge(
        "history", make_quotes_df(spark, *((*q, 1, 0, "CVM", 1) for q in history))
    )

    def spy_read(table, folders):
        folders = list(folders)
        months_read.update(int(folder.rpartition("=")[2]) for folder in folders)
        return real_read(table, folders)

    with monkeypatch.context() as patch:
        patch.setattr(MergedTable, "_read", spy_read)
        target.merge(
            "late", make_quotes_df(spark, ("1", "2024-06-15", 2, 1, 0, "CVM", 2))
        )
    assert months_read - {0} == {202402, 202406, 202410}
    nonzero_returns = values(
        target.read().filter("retorno_pct <> 0"), "data_cotacao", "retorno_pct"
    )
    assert nonzero_returns == [("2024-06-15", 100), ("2024-10-15", -50)]
