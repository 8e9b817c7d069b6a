"""Fund allocations by asset type, in long format and as feature vectors."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from lastro.operators.skew import join_lookup, with_row_number, with_group_aggregates

# Floating-point sums vary slightly with summation order. Rounding keeps models reproducible.
STABLE_DECIMAL_PLACES = 9


def compute_asset_type_weights(holdings: DataFrame) -> DataFrame:
    """Compute each asset type's fraction of a fund's total market value in ``holdings``."""
    values_by_type = holdings.groupBy("cnpj", "tipo_ativo").agg(
        F.sum("valor_mercado").alias("value")
    )
    return with_group_aggregates(values_by_type, ["cnpj"], total=F.sum("value")).select(
        "cnpj", "tipo_ativo", (col("value") / col("total")).alias("weight")
    )


def build_profile_vectors(weights: DataFrame) -> DataFrame:
    """Build one sparse ``features`` vector per fund, with one dimension per asset type."""
    asset_types = with_row_number(
        weights.select("tipo_ativo").distinct(), [], ["tipo_ativo"], "type_no"
    )
    entry = struct(
        (col("type_no") - 1).alias("indices"),
        F.round("weight", STABLE_DECIMAL_PLACES).alias("values"),
    )
    # Spark SQL has no sparse vector constructor, but it can parse VectorUDT's serialized form.
    arrays = (col("own")[name].alias(name) for name in ("indices", "values"))
    vector_struct = struct(
        lit(0).alias("type"), lit(asset_types.count()).alias("size"), *arrays
    )
    vector_json = to_json(struct(vector_struct.alias("features")))
    vector = from_json(vector_json, StructType().add("features", VectorUDT()))[
        "features"
    ]
    return (
        join_lookup(weights, asset_types, ["tipo_ativo"])
        .groupBy("cnpj")
        .agg(sort_array(collect_list(entry)).alias("own"))
        .select("cnpj", vector.alias("features"))
    )
