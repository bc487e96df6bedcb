"""Small DataFrames built from driver-side values."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: StructType | str
) -> DataFrame:
    """Embed the rows as a literal in the plan; ``createDataFrame`` would start Python workers."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_literal = from_json(lit(json.dumps(rows, default=str)), ArrayType(row_type))
    return spark.range(0, 1, 1, 1).select(inline(rows_literal))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return literal_table(spark, [], schema).limit(0)
