"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages but the last preserve the input schema. Null and empty texts pass the filters, count as
duplicates of each other, and are packed as an end-of-document token. Repeated rows are
deduplicated, rows without an id are never treated as duplicates, and empty input produces no
sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lastro.llm.decontamination import drop_contaminated
from lastro.llm.near_duplicates import drop_near_duplicates
from lastro.llm.queries import build_packing_plan, read_table, secret_scanner
from lastro.llm.toxicity import ToxicityModel
from lastro.storage import materialize, scratch_space


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labels table and drop the documents it flags."""
    return ToxicityModel.fit(docs, read_table(spark, sf_dir, "labels")).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars`` if present."""
    redacted = secret_scanner().redact(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_table(spark, sf_dir)
    *filter_stages, (last_name, last_stage) = STAGES
    with scratch_space() as checkpoint:
        for name, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
