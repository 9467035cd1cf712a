"""Small relational operators the jobs share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop a row when any of ``subset`` (default: every column) is null or NaN."""
    cols = list(subset) if subset is not None else df.columns
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    cond = F.lit(True)
    for c in cols:
        col = F.col(f"`{c}`")
        ok = col.isNotNull() & ~F.isnan(col) if c in floating else col.isNotNull()
        cond = cond & ok
    return df.filter(cond)


def align_by_position(left: DataFrame, right: DataFrame, on: str = "row_idx") -> DataFrame:
    """Pair row i of ``left`` with row i of ``right``; the shorter side pads with nulls."""
    return left.join(right, on, "full")


def round_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Round to whole numbers (halves away from zero) and cast to float."""
    out = df
    for c in columns:
        out = out.withColumn(c, F.round(F.col(c)).cast("float"))
    return out
