"""Hearing type catalog: rule category and variant per type id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import codes
from ..sources.storage import current_table, replace_table
from ..sources.tables import Sources

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("id_tipo_audiencia", T.IntegerType(), False),
        T.StructField("categoria_regra", T.StringType(), True),
        T.StructField("descricao", T.StringType(), True),
        T.StructField("variante", T.StringType(), True),
        T.StructField("status_no_documento", T.StringType(), True),
        T.StructField("data_confirmacao", T.DateType(), True),
        T.StructField("notas", T.StringType(), True),
    ]
)


def catalog_seed(src: Sources) -> DataFrame:
    """The seed rows: type ids 1..37 with category, variant and the type label."""
    spark = src.spark
    ids = spark.range(1, codes.CATALOG_SIZE + 1).select(F.col("id").cast("int").alias("id_tipo_audiencia"))
    cat = F.lit(codes.CATALOG_OUT_OF_SCOPE)
    for label, type_ids in reversed(codes.CATALOG_CATEGORIES):
        cat = F.when(F.col("id_tipo_audiencia").isin(*type_ids), F.lit(label)).otherwise(cat)
    var = F.lit(None).cast("string")
    for label, type_ids in reversed(codes.CATALOG_VARIANTS):
        var = F.when(F.col("id_tipo_audiencia").isin(*type_ids), F.lit(label)).otherwise(var)
    labels = src.lookup_domain("tipo_audiencia").select(
        F.col("id").cast("int").alias("id_tipo_audiencia"), F.col("descricao")
    )
    return ids.join(labels, "id_tipo_audiencia", "left").select(
        "id_tipo_audiencia", cat.alias("categoria_regra"), "descricao", var.alias("variante")
    )


def upsert_catalog(spark: SparkSession, path: str, seed: DataFrame) -> DataFrame:
    """Reseed: one row per type id; category and variant replaced, other columns kept."""
    kept = current_table(spark, path, CATALOG_SCHEMA).drop("categoria_regra", "variante")
    merged = seed.select("id_tipo_audiencia", "categoria_regra", "variante", F.col("descricao").alias("seed_desc")).join(
        kept, "id_tipo_audiencia", "full_outer"
    )
    return replace_table(merged.withColumn("descricao", F.coalesce("descricao", "seed_desc")).select(CATALOG_SCHEMA.names), path)
