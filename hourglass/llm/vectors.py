"""Vectors as exact integers, so that distances and centres do not depend on the order of sums."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.common import column

DIMENSIONS = 64


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Rows whose ``embedding`` has ``dimensions`` components, none null or not finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where((F.size("embedding") == dimensions) & finite)


def integers(batch: pa.RecordBatch, scale: int, dimensions: int = DIMENSIONS) -> np.ndarray:
    """``floor(scale * x)`` of every component, one row for each vector."""
    flat = column(batch, "embedding").flatten().to_numpy(zero_copy_only=False)
    scaled = np.floor(flat.astype(np.float64).reshape(-1, dimensions) * scale)
    # Squared distances of whole vectors must fit 64 bits.
    limit = np.sqrt(2.0**60 / dimensions)
    if len(scaled) and np.abs(scaled).max() > limit:
        raise ValueError(f"a vector component is beyond {limit / scale:.0f}")
    return scaled.astype(np.int64)
