"""What operators on embeddings share: which vectors are usable, and comparing them in bounded blocks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector is not null or empty and all its components are finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))), F.lit(False))


def block_count(rows: int, size: int) -> int:
    """How many blocks of about ``size`` rows hold ``rows``."""
    return max(1, -(-rows // size))


def matrix(column: pd.Series, kind: type) -> np.ndarray:
    """The vectors of a column as rows of a matrix."""
    return np.stack(column.to_numpy()).astype(kind) if len(column) else np.zeros((0, 0), kind)
