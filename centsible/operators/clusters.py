"""Merchant codes that belong to one business.

Codes are linked when any directory row (baseline or update) gives them
names with the same normal form; clusters are the connected components.
Each code is linked to the smallest code of every name it carries, so a name
shared by many codes costs one link per code.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components


def normal_name_text(name: str | None) -> str | None:
    """NFKC form, case-folded, white-space runs made one blank, trimmed."""
    if name is None:
        return None
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", name).casefold()).strip()


def normal_name(names):
    """Column of normal forms (an Arrow-batched pandas UDF; the helper is
    built here so tasks need only the standard library and pandas)."""
    def normalise(batch: pd.Series) -> pd.Series:
        import re as re_
        import unicodedata as ud

        def one(name):
            if name is None:
                return None
            return re_.sub(r"\s+", " ", ud.normalize("NFKC", name).casefold()).strip()
        return batch.map(one)
    return F.pandas_udf(normalise, "string")(names)


def code_name_links(directory: DataFrame, updates: DataFrame) -> DataFrame:
    rows = directory.select("merchant_code", "merchant_name").unionByName(
        updates.select("merchant_code", "merchant_name"))
    return rows.distinct().select("merchant_code", normal_name("merchant_name").alias("name"))


def merchant_name_clusters(directory: DataFrame, updates: DataFrame) -> DataFrame:
    named = code_name_links(directory, updates)
    smallest = named.groupBy("name").agg(F.min("merchant_code").alias("b"))
    links = named.join(smallest, "name").select(F.col("merchant_code").alias("a"), "b")
    labels = connected_components(links).select(F.col("node").alias("merchant_code"), F.col("component").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("merchant_code", F.col("label").alias("cluster_id"), "cluster_size")
