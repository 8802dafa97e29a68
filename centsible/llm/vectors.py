"""Whole-number vectors shared by the operators on embeddings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .search import quantised


def whole_vectors(rows: DataFrame, key: str, vector: str, **columns: Column) -> DataFrame:
    """``id, vector`` and the given columns of the rows that can be compared:
    vectors without null or non-finite components, as long as that of the
    smallest key."""
    found = rows.select(F.col(key).cast("long").alias("id"), quantised(F.col(vector)).alias("vector"),
                        *[column.alias(name) for name, column in columns.items()]).where("vector IS NOT NULL AND id IS NOT NULL")
    first = found.agg(F.min_by(F.size("vector"), "id")).first()[0]
    return found.where(F.size("vector") == (first or 0))


def matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors of equal length as rows of one array."""
    return np.stack(vectors.to_list()) if len(vectors) else np.zeros((0, 0), np.int64)
