"""Embeddings as whole numbers, and blocks of them as binary matrices."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Components become whole steps of 1/SCALE.
SCALE = 256
# Largest component that is taken: beyond it, sums of squares could leave 64 bits.
LIMIT = float(1 << 18)


def is_usable(vector: str = "embedding") -> Column:
    """Whether a vector is there and all its components are numbers within the limit."""
    fits = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) <= LIMIT))
    return F.coalesce(fits & (F.size(vector) > 0), F.lit(False))


def common_size(rows: DataFrame, vector: str = "embedding", parts: int = 1) -> int:
    """Length that most vectors have (the shortest of equally common ones), among multiples of ``parts``; 0 without any."""
    sizes = rows.groupBy(F.size(vector).alias("size")).count().where(F.col("size") % parts == 0)
    row = sizes.orderBy(F.desc("count"), "size").first()
    return row["size"] if row else 0


def whole_steps(vectors: np.ndarray) -> np.ndarray:
    """Components in whole steps, rounded down."""
    return np.floor(vectors.astype(np.float64) * SCALE).astype(np.int64)
