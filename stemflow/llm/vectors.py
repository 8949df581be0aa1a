"""Reading embedding columns: which vectors can be compared, and batches of them as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has the commonest length, finite components and is not all zero."""
    sizes = (rows.where(F.size(vector) > 0).groupBy(F.size(vector).alias("size")).count()
             .orderBy(F.desc("count"), F.desc("size")).limit(1).collect())
    return rows.where(_usable(F.col(vector), sizes[0]["size"] if sizes else 0))


def _usable(vector: Column, size: int) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    return F.coalesce((F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long vectors as the rows of a matrix in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = np.asarray(column.flatten(), dtype=np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def sampled(rows: DataFrame, id_col: str, size: int) -> DataFrame:
    """About ``size`` rows, picked by a hash of their id: the same ones on every run."""
    share = min(1.0, size / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1 << 30)) < int(share * (1 << 30)))
