"""Keep columns that an operator does not use out of its way, so that none of their names can clash with its own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REST = "__rest"


def set_aside(df: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, and all others as one."""
    others = [df[f"`{c}`"].alias(c) for c in df.columns if c not in used]
    return df.select(*used, F.struct(F.lit(0).alias("__none"), *others).alias(REST))


def brought_back(columns: list[str], used: tuple[str, ...]) -> list[Column]:
    """All ``columns`` of the frame before, those ``used`` with the values they have now."""
    return [F.col(c) if c in used else F.col(REST).getField(c).alias(c) for c in columns]
