"""Entity lookup seed: registered entities with text columns, as a CSV seed
gives them. Creation and update times are typed on loading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.schema import LOOKUP_COLUMNS

# Time formats the seed uses, tried in this order.
LOOKUP_TIME_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "dd/MM/yyyy HH:mm"]

LOOKUP_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LOOKUP_COLUMNS])


def parse_time(text: Column, formats: list[str] = LOOKUP_TIME_FORMATS) -> Column:
    """The first format that reads the whole text, in the session zone (UTC);
    empty or other text gives null."""
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in formats])


def type_lookup(seed: DataFrame) -> DataFrame:
    """Seed rows with ``created_at`` and ``updated_at`` as timestamps; other
    columns pass unchanged, case and spaces kept."""
    return seed.select(
        *[
            parse_time(F.col(c)).alias(c) if c in ("created_at", "updated_at") else F.col(c)
            for c in LOOKUP_COLUMNS
        ]
    )


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Load a CSV seed with a header and type its times."""
    seed = spark.read.schema(LOOKUP_TEXT_SCHEMA).option("header", "true").csv(path)
    return type_lookup(seed)
