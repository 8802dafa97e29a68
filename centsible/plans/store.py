"""Parquet tables published in numbered versions, partition by partition.

Layout of a table under ``root/<name>``::

    data/v=N/year=Y/month=M/part-*.parquet   rows of partition (Y, M) written by version N
    _manifest/v=N/part-0.parquet             (year, month, data_v, level) in force at version N

A version writes only the partitions it touches, into its own ``v=N``
folder, and then commits a one-file manifest listing every partition folder
in force.  Readers take the newest committed manifest, so they never see a
half-written partition, and a replayed version rewrites the same folders
with the same rows.  The store only ever writes below its own root.

Appends leave a partition with many small folders.  Whenever ``FANOUT`` of one
level have gathered, the next append rewrites them as one folder of the level
above, so their number grows with the logarithm of the number of appends and
each row is rewritten only that often.

A table with a key can also be upserted: the version holds only the new and
changed rows, and readers take each key's newest row.  So changing one key costs
one row, not a rewrite of its whole partition.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

PARTITIONS = ["year", "month"]
_PARTITION_PATH = re.compile(r"/year=(-?\d+)/month=(-?\d+)/")
_MANIFEST_PATH = re.compile(r"/_manifest/v=(\d+)/")
MANIFEST_SCHEMA = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
                               T.StructField("data_v", T.LongType()), T.StructField("level", T.IntegerType())])
FANOUT = 8


def folders_to_merge(entries: list) -> dict[tuple[int, int], tuple[list, int]]:
    """Per partition with enough folders of one level: those folders, and the
    level of the folder that takes their place."""
    by_partition = defaultdict(list)
    for entry in entries:
        by_partition[entry["year"], entry["month"]].append(entry)
    due = {}
    for partition, own in by_partition.items():
        taken, level = [], 0
        while len(same := [e for e in own if e["level"] == level]) >= FANOUT:
            taken += same
            level += 1
        if taken:
            due[partition] = taken, level
    return due


def newest_rows(rows: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """The row of each key that the greatest version ``v`` wrote."""
    values = [c for c in columns if c not in key]
    return (rows.groupBy(*key).agg(F.max_by(F.struct(*values), "v").alias("_row"))
            .select(*key, "_row.*").select(*columns))


def gathered(rows: DataFrame) -> DataFrame:
    """``rows`` rebalanced by partition: adaptive execution merges small outputs
    and splits a hot month, so each partition gets a few large files."""
    return rows.hint("rebalance", *PARTITIONS)


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._committed: dict[str, set[int]] = {}
        self._manifests: dict[tuple[str, int], list] = {}

    def _table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> set[int]:
        """Committed versions of a table, from the names of its manifests."""
        if name not in self._committed:
            try:
                files = self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self._table(name)}/_manifest").inputFiles()
            except AnalysisException:
                files = []
            self._committed[name] = {int(_MANIFEST_PATH.search(path).group(1)) for path in files}
        return self._committed[name]

    def version(self, name: str, before: int | None = None) -> int | None:
        """Newest committed version of a table (below ``before`` if given)."""
        return max((v for v in self._versions(name) if before is None or v < before), default=None)

    def in_force(self, name: str, before: int | None = None) -> list:
        """Manifest entries (year, month, data_v, level) of the newest version
        below ``before``: the only manifest that is read."""
        version = self.version(name, before)
        if version is None:
            return []
        if (name, version) not in self._manifests:
            manifest = self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self._table(name)}/_manifest/v={version}")
            self._manifests[name, version] = [r.asDict() for r in manifest.collect()]
        return self._manifests[name, version]

    def read(self, name: str, schema: T.StructType, before: int | None = None, since: int | None = None,
             key: list[str] | None = None) -> DataFrame:
        """Rows in force (at the newest version below ``before``), with
        ``year`` and ``month`` as regular columns.  ``schema`` lists the
        stored columns including ``year`` and ``month``.  With ``since``, only
        folders written after that version are read: they hold all rows that
        came later, and may hold older ones that were rewritten.  An upserted table
        needs its ``key``, which includes ``year`` and ``month``."""
        parts = [e for e in self.in_force(name, before) if since is None or e["data_v"] > since]
        folders = Counter((e["year"], e["month"]) for e in parts)
        several = [e for e in parts if key and folders[e["year"], e["month"]] > 1]
        if not several:
            return self._folders(name, schema, parts).drop("v")
        newest = newest_rows(self._folders(name, schema, several), key, schema.fieldNames())
        if len(several) == len(parts):
            return newest
        return newest.unionByName(self._folders(name, schema, [e for e in parts if e not in several]).drop("v"))

    def _folders(self, name: str, schema: T.StructType, parts: list) -> DataFrame:
        """Rows of some folders, with the version ``v`` that wrote them."""
        if not parts:
            # The filter shows Spark that there are no rows, so it plans no join with them.
            return self.spark.createDataFrame([], schema).withColumn("v", F.lit(0)).where(F.lit(False))
        data = f"{self._table(name)}/data"
        paths = [f"{data}/v={p['data_v']}/year={p['year']}/month={p['month']}" for p in parts]
        full = T.StructType(schema.fields + [T.StructField("v", T.LongType())])
        return (self.spark.read.schema(full).option("basePath", data).parquet(*paths)
                .select(*schema.fieldNames(), "v"))

    def publish(self, name: str, rows: DataFrame, version: int, mode: str = "replace",
                touched: DataFrame | None = None, key: list[str] | None = None, gather: bool = True) -> None:
        """Publish ``rows`` as version ``version``.

        ``replace``: the partitions holding ``rows`` (plus any listed in
        ``touched``) afterwards hold exactly ``rows``.  ``append``: ``rows``
        are added to whatever their partitions already hold.  ``upsert``: as
        ``append``, but rows replace those of the same ``key``.  The previous
        state is the newest version below ``version``, so a replay of the
        same version gives the same table.  The manifest is metadata (one
        entry per partition), kept on the driver.

        Rows are gathered by partition first; without ``gather`` each task writes
        those it holds, which suits rows read from this store's own folders."""
        data = f"{self._table(name)}/data"
        old = self.in_force(name, version)
        merged = folders_to_merge(old) if mode != "replace" else {}
        absorbed = [entry for entries, _ in merged.values() for entry in entries]
        if absorbed:
            both = rows.withColumn("v", F.lit(version)).unionByName(self._folders(name, rows.schema, absorbed))
            rows = newest_rows(both, key, rows.columns) if mode == "upsert" else both.drop("v")
        ((gathered(rows) if gather else rows)
         .write.partitionBy(*PARTITIONS).mode("overwrite").parquet(f"{data}/v={version}"))
        written = self._written_partitions(f"{data}/v={version}", rows.schema)
        replaced = set(written)
        if mode == "replace" and touched is not None:
            replaced |= {(r["year"], r["month"]) for r in touched.select(*PARTITIONS).distinct().collect()}
        if not replaced:
            return
        kept = [e for e in old if e not in absorbed and (mode != "replace" or (e["year"], e["month"]) not in replaced)]
        entries = kept + [{"year": y, "month": m, "data_v": version, "level": merged.get((y, m), ([], 0))[1]}
                          for y, m in sorted(written)]
        (self.spark.createDataFrame(entries, MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite")
         .parquet(f"{self._table(name)}/_manifest/v={version}"))
        self._versions(name).add(version)
        self._manifests[name, version] = entries

    def _written_partitions(self, folder: str, schema: T.StructType) -> set:
        """Partitions present in a just-written folder, from its file listing."""
        files = self.spark.read.schema(schema).parquet(folder).inputFiles()
        found = set()
        for path in files:
            match = _PARTITION_PATH.search(path)
            if match:
                found.add((int(match.group(1)), int(match.group(2))))
        return found

    def write_mark(self, name: str, version: int, value: int | None) -> None:
        """Record a small progress value (such as the last seq read)."""
        schema = T.StructType([T.StructField("value", T.LongType())])
        (self.spark.createDataFrame([(value,)], schema).coalesce(1).write.mode("overwrite")
         .parquet(f"{self.root}/_marks/{name}/v={version}"))

    def read_mark(self, name: str, before: int | None = None) -> int | None:
        try:
            marks = self.spark.read.parquet(f"{self.root}/_marks/{name}")
        except AnalysisException:
            return None
        if before is not None:
            marks = marks.where(F.col("v") < before)
        row = marks.orderBy(F.col("v").desc()).select("value").first()
        return None if row is None else row["value"]

    def latest_mark(self, name: str) -> tuple[int, int | None]:
        """The newest version that recorded a value, and the value; version 0 if none did."""
        try:
            marks = self.spark.read.parquet(f"{self.root}/_marks/{name}")
        except AnalysisException:
            return 0, None
        row = marks.orderBy(F.col("v").desc()).select("v", "value").first()
        return (0, None) if row is None else (row["v"], row["value"])

    def begin(self, stage: str, tables: list[str]) -> tuple[int, int | None]:
        """The version that a run of ``stage`` writes, and the value its last
        finished run recorded.  A run ends with ``write_mark(stage, version,
        value)``; the next one after a run that did not writes the same version
        again.  Otherwise the version is above those of all ``tables``."""
        finished, value = self.latest_mark(stage)
        started, _ = self.latest_mark(f"{stage}_started")
        if started > finished:
            return started, value
        version = max(self.next_version(tables), finished + 1)
        self.write_mark(f"{stage}_started", version, None)
        return version, value

    def read_mark_at(self, name: str, version: int) -> int | None:
        """The value recorded by exactly ``version``, if any."""
        try:
            marks = self.spark.read.parquet(f"{self.root}/_marks/{name}")
        except AnalysisException:
            return None
        row = marks.where(F.col("v") == version).select("value").first()
        return None if row is None else row["value"]

    def next_version(self, names: list[str]) -> int:
        """One more than the newest version of any of ``names``."""
        versions = [v for v in (self.version(n) for n in names) if v is not None]
        return (max(versions) + 1) if versions else 1
