"""Read landed files, classify them by dataset and detect missing deliveries."""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    date_format,
    explode,
    expr,
    left,
    length,
    lit,
    replace,
    sequence,
    substring_index,
    try_url_decode,
    when,
)

from lastro.functions.dates import MonthWindow
from lastro.schemas import LANDED_FILES, get_input_schema

DAILY = "daily"
MONTHLY = "monthly"
PORTFOLIO = "portfolio"
PROFILE = "profile"
EXCHANGE = "exchange"
OTHER = "other"

# The regulator's file name templates for each dataset. The placeholder is the month as YYYYMM.
MONTHLY_FILE_NAMES = {
    DAILY: ("inf_diario_fi_%s.zip", "inf_diario_fim_%s.zip"),
    MONTHLY: ("inf_mensal_fi_%s.zip",),
    PORTFOLIO: ("cda_fi_%s.zip",),
    PROFILE: ("perfil_mensal_fi_%s.csv",),
}
WORKBOOK_EXTENSION = ".xlsx"
# Wildcard prefix for path lists: matches the file name in any sender's folder.
ANY_FOLDER_PREFIX = "*/"


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per landed file from a ``.parquet`` table of files or a directory tree.

    For a directory, path filters are pushed down to the listing, so excluded files are not opened.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(get_input_schema(LANDED_FILES)).parquet(path)
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select(
        col("_metadata.file_path").alias("file_path"),
        col("modificationTime").alias("landed_at"),
        col("length").alias("size_bytes"),
        col("content").alias("file_bytes"),
    )


def file_name() -> Column:
    """Return the base name of ``file_path``."""
    return substring_index("file_path", "/", -1)


def folder() -> Column:
    """Return the parent folder of ``file_path``, which identifies the sender."""
    return left("file_path", length("file_path") - length(file_name()) - 1)


def infer_dataset() -> Column:
    """Infer the dataset from the exact file name in ``file_path``."""
    dataset_col = when(col("file_path").endswith(WORKBOOK_EXTENSION), EXCHANGE)
    for dataset, templates in MONTHLY_FILE_NAMES.items():
        pattern = "|".join(re.escape(template) % r"\d{6}" for template in templates)
        dataset_col = dataset_col.when(file_name().rlike(rf"^(?:{pattern})\z"), dataset)
    return dataset_col.otherwise(OTHER)


def build_manifest(
    files: DataFrame,
    window: MonthWindow,
    datasets: Iterable[str] = tuple(MONTHLY_FILE_NAMES),
) -> DataFrame:
    """List the regulator files expected in each folder for ``window`` and flag those present."""
    templates = [
        name for dataset in datasets for name in MONTHLY_FILE_NAMES.get(dataset, ())
    ]
    landed = files.select(
        folder().alias("folder"), file_name().alias("file_name"), "size_bytes"
    )
    months = sequence(lit(window.first), lit(window.last), expr("interval 1 month"))
    year_month = date_format("file_month", "yyyyMM")
    return (
        landed.select("folder")
        .distinct()
        .withColumn(
            "file_month", explode(when(lit(window.first <= window.last), months))
        )
        .withColumn("template", explode(lit(templates)))
        .withColumn("file_name", replace("template", lit("%s"), year_month))
        .join(landed, ["folder", "file_name"], "left")
        .select(
            "folder",
            "file_name",
            "file_month",
            col("size_bytes").isNotNull().alias("present"),
            "size_bytes",
        )
    )


def matches_any_path(paths: Sequence[str]) -> Column:
    """Return whether ``file_path`` is in ``paths``, as a full path or as ``*/<name>``."""
    return reduce(
        or_, (candidate.isin(*paths) for candidate in _path_match_candidates())
    )


def find_missing_files(files: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Return the ``folder`` and ``file_name`` of each entry in ``paths`` that has not landed."""
    landed = files.select(explode(array(*_path_match_candidates())).alias("file_path"))
    expected_path = explode(lit(sorted(set(paths))).cast("array<string>")).alias(
        "file_path"
    )
    return (
        files.sparkSession.range(1, numPartitions=1)
        .select(expected_path)
        .join(landed, "file_path", "left_anti")
        .select(folder().alias("folder"), file_name().alias("file_name"))
    )


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition files by path so that they are unpacked in parallel on all cores.

    A high partition count does not rule out skew: all rows of a Parquet row group are read into
    a single partition, regardless of the row group's size.
    """
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(
        max(parallelism, files.rdd.getNumPartitions()), "file_path"
    )


def _path_match_candidates() -> list[Column]:
    """Return the raw, decoded and wildcard forms of ``file_path``, which listings URL-encode."""
    decoded_path = try_url_decode(replace("file_path", lit("+"), lit("%2B")))
    paths = [col("file_path"), decoded_path]
    return paths + [
        concat(lit(ANY_FOLDER_PREFIX), substring_index(path, "/", -1)) for path in paths
    ]
