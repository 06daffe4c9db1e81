"""Fitting rows to a declared table schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Columns in the declared order and types: present columns are cast
    (text to integers or timestamps, with unparsable values NULL), absent
    columns become typed NULLs, and extra columns are dropped."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    present = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = present.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f"`{src}`").try_cast(f.dataType).alias(f.name))
    return df.select(*cols)
