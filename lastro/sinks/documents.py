"""Writers for the dashboard JSON: one ``funds/<cnpj>.json`` per fund, plus ``index.json``.

Documents are never built as a single value, so fund size is not a constraint. Spark serializes
each array element as its own line, with a few extra lines for the surrounding JSON syntax.

Unpublished files are stored in the sibling directory ``<output_dir>.work``, which holds temporary
files from an in-progress export and archived documents.
"""

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    struct,
    substr,
    to_json,
)

from lastro.operators.documents import format_timestamp
from lastro.schemas import FUNDS_FOLDER, INDEX_FIELDS, INDEX_FILE
from lastro.sinks.text_files import archive_files, write_text_files


def write_fund_documents(
    overviews: DataFrame, series: dict[str, DataFrame], output_dir: str
) -> None:
    """Write one JSON document per row of ``overviews``, with that fund's ``series`` records."""
    first_key, *other_keys = series
    latest_json = _to_json(
        struct("latest_snapshot", "latest_cotistas", "latest_holdings")
    )
    template = array(
        concat(
            lit('{"metadata":'),
            _to_json("metadata"),
            lit(f',"series":{{"{first_key}":['),
        ),
        *(lit(f'],"{key}":[') for key in other_keys),
        concat(lit("]},"), substr(latest_json, lit(2))),
    )
    file_name = concat("cnpj", lit(".json")).alias("name")
    array_dfs = [df.select(file_name, "seq", "record") for df in series.values()]
    templates = overviews.select(file_name, template.alias("frame"))
    _write_templated_files(
        templates,
        array_dfs,
        f"{output_dir}/{FUNDS_FOLDER}",
        _get_work_folder(output_dir),
    )


def unpublish_fund_documents(funds: DataFrame, output_dir: str) -> None:
    """Unpublish the given funds' documents by moving them to a new archive directory."""
    file_names = funds.filter(col("cnpj").rlike(r"^\d+\z")).select(
        concat("cnpj", lit(".json")).alias("name")
    )
    archive_dir = f"{_get_work_folder(output_dir)}/withdrawn/{uuid.uuid4().hex}"
    archive_files(file_names, f"{output_dir}/{FUNDS_FOLDER}", archive_dir)


def write_index(index: DataFrame, output_dir: str, generated_at: datetime) -> None:
    """Write the index ordered by ``entry_no``. Call this after writing the fund documents."""
    file_name = lit(INDEX_FILE).alias("name")
    template = lit(
        [f'{{"generated_at":"{format_timestamp(generated_at)}","funds":[', "]}"]
    )
    templates = index.sparkSession.range(1, numPartitions=1).select(
        file_name, template.alias("frame")
    )
    entries = index.select(file_name, "entry_no", struct(*INDEX_FIELDS))
    _write_templated_files(
        templates, [entries], output_dir, _get_work_folder(output_dir)
    )


def _get_work_folder(output_dir: str) -> str:
    return f"{output_dir.rstrip('/')}.work"


def _write_templated_files(
    templates: DataFrame, array_dfs: Sequence[DataFrame], output_dir: str, work_dir: str
) -> None:
    """Write files by interleaving the template fragments in ``frame`` with each array's elements.

    Each DataFrame in ``array_dfs`` has file name, position and element columns. Elements are
    shuffled as structs and serialized to JSON afterwards, which greatly reduces shuffle size.
    """
    lines = templates.select(
        "name", posexplode("frame").alias("position", "text")
    ).select("name", (col("position") * 2).alias("section"), "text")
    element_cols = [f"element_{i}" for i in range(len(array_dfs))]
    for i, (df, element_col) in enumerate(zip(array_dfs, element_cols)):
        section = df.toDF("name", "seq", element_col).withColumn(
            "section", lit(i * 2 + 1)
        )
        lines = lines.unionByName(section, allowMissingColumns=True)
    text = coalesce("text", *map(_to_json, element_cols))
    write_text_files(
        lines,
        text,
        ["seq", *element_cols],
        output_dir,
        work_dir,
        closing_section=2 * len(array_dfs),
    )


def _to_json(value: Column | str) -> Column:
    return to_json(value, {"ignoreNullFields": "false"})
