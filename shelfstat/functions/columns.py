"""Helpers for columns with arbitrary names and data types."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

_UNHASHABLE_TYPE_PATTERN = re.compile("map<|variant")


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, so that dots and backticks are treated literally."""
    return "`{}`".format(name.replace("`", "``"))


def row_hash(df: DataFrame) -> Column:
    """Return a 64-bit row hash. Maps and variants, which Spark cannot hash, are cast to string."""

    def to_hashable(name: str, dtype: str) -> Column:
        column = col(quoted(name))
        return (
            column.cast("string") if _UNHASHABLE_TYPE_PATTERN.search(dtype) else column
        )

    return xxhash64(*(to_hashable(name, dtype) for name, dtype in df.dtypes))
