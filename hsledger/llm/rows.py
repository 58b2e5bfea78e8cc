"""Carrying whole input rows through an operator without name clashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW = "_input_row"


def packed(df: DataFrame, **derived: Column) -> DataFrame:
    """One struct column with every input column, beside the derived ones, whatever the input columns are called."""
    return df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias(ROW), *(c.alias(n) for n, c in derived.items()))


def unpacked(df: DataFrame, *more: str | Column) -> DataFrame:
    """The input columns again, followed by the columns in ``more``."""
    return df.select(f"{ROW}.*", *more)


def text_or_empty(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))
