"""Header CSV exchange files: the feature dataset, predictions and attributions.

``read_csv_table`` reads such a file with every column as text, strips a
byte-order mark from the first header, checks the required columns, casts to
the declared types with ``try_cast`` (text that does not parse becomes null)
and, when asked, drops rows where a required numeric value is present but
does not parse (empty values stay null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

BOM = "﻿"


def read_csv_table(spark: SparkSession, path: str, schema: StructType,
                   required: list[str] | None = None, drop_bad_rows: bool = False) -> DataFrame:
    """A typed DataFrame from header CSV; a missing required column is an error."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    raw = raw.toDF(*[c.removeprefix(BOM).strip() for c in raw.columns])
    need = list(required if required is not None else schema.fieldNames())
    missing = [c for c in need if c not in raw.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    cols = [(F.expr(f"try_cast(`{f.name}` AS {f.dataType.simpleString()})") if f.name in raw.columns
             else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields]
    if not drop_bad_rows:
        return raw.select(*cols)
    # a value that is present but does not parse makes the row bad; an empty value stays null
    numeric = [f.name for f in schema.fields if f.name in need and isinstance(f.dataType, NumericType)]
    bad = F.lit(False)
    for c in numeric:
        bad = bad | (F.col(f"`{c}`").isNotNull() & F.expr(f"try_cast(`{c}` AS double)").isNull())
    return raw.where(~bad).select(*cols)
