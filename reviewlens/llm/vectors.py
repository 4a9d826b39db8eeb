"""Reading embedding columns: which rows count, and Arrow batches as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(vectors: DataFrame, *columns: str) -> DataFrame:
    """``embedding`` as doubles, beside ``columns``, of the rows with a complete vector.

    Vectors that are null or empty, or hold a null or non-finite component, are
    left out. So are vectors of another length than most (the longer of two
    equally frequent lengths counts), as they belong to another space.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = vectors.select(*columns, F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("embedding").isNotNull()).where(finite & (F.size("embedding") > 0))
    lengths = whole.groupBy(F.size("embedding").alias("length")).count()
    length = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size("embedding") == (length["length"] if length else 0))


def as_matrix(column: pa.Array) -> np.ndarray:
    """A batch's vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
