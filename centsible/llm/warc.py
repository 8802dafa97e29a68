"""Write web pages to WARC archives and read them back.

Archives do not depend on the cluster: pages are split into ranges of ids at
fixed places, sorted, and a range starts a new file whenever the compressed
size reaches a limit.  Dates, digests and record ids follow from the rows, so a
repeated task writes the same bytes.  Each file is written under a temporary
name and renamed when complete; readers take only files listed in the manifest,
which is written last.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "file string, records long, compressed_bytes long, sha1 string"
RECORDS = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
#: Tasks that read archives; each takes several files where there are more.
MOST_READERS = 10_000


def location(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that driver and executors share."""
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)


def range_bounds(pages: DataFrame, key: str, rows_per_range: int) -> list[int]:
    """Ids at which ranges begin.  They come from a sample picked by hash, so
    they are the same however the table is partitioned."""
    ranges = -(-pages.count() // rows_per_range)
    if ranges < 2:
        return []
    every = max(1, rows_per_range // 50)
    sample = np.sort(pages.where(F.pmod(F.xxhash64(key), F.lit(every)) == 0).select(key).distinct().toPandas()[key].to_numpy())
    return [int(part[0]) for part in np.array_split(sample, ranges)[1:] if len(part)]


def digest_text(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member; a revisit carries the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date,
               "WARC-Target-URI": None if url is None else "".join(c if c > " " else f"%{ord(c):02X}" for c in url),
               "WARC-Payload-Digest": f"sha1:{digest_text(hashlib.sha1(payload).digest())}",
               "WARC-Block-Digest": f"sha1:{digest_text(hashlib.sha1(block).digest())}",
               "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
               "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
               "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
                   file_bytes: int = 256 << 20, rows_per_range: int = 20_000, smallest_revisit: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page under ``folder`` and return the manifest.

    Of pages with equal payloads of at least ``smallest_revisit`` bytes the one
    with the smallest key is a response and the others revisit it.  A null
    payload is empty.  Rows that repeat a key are written each.  ``folder`` must
    be new, and reachable by all executors through pyarrow's file systems."""
    rows = pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"),
                        F.encode(F.coalesce(html, F.lit("")), "UTF-8").alias("payload"))
    digests = rows.where(F.octet_length("payload") >= smallest_revisit).select("page_id", F.sha1("payload").alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    revisits = digests.join(first, "digest").where("page_id <> refers_to").select("page_id", "refers_to").distinct()
    bounds = np.array(range_bounds(rows, "page_id", rows_per_range), np.int64)
    filesystem, root = location(folder)
    filesystem.create_dir(root, recursive=True)

    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(), side="right"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared, top = location(folder)
        out, done = None, []
        shard = number = records = size = 0
        revisit = None, 0

        def finish() -> None:
            out.close()
            name = f"pages-{shard:06d}-{number:05d}.warc.gz"
            shared.move(temporary, f"{top}/{name}")
            done.append((name, records, size, digest.hexdigest()))
        for batch in batches:
            for own, page, address, payload, refers in zip(batch["shard"], batch["page_id"], batch["url"], batch["payload"], batch["refers_to"]):
                if payload is None:  # announces that the page's rows are revisits
                    revisit = page, int(refers)
                    continue
                if out and (own != shard or size >= file_bytes):
                    finish()
                    number, out = (number + 1 if own == shard else 0), None
                shard = own
                if not out:
                    temporary, digest, records, size = f"{top}/.{uuid.uuid4().hex}.tmp", hashlib.sha1(), 0, 0
                    out = shared.open_output_stream(temporary)
                member = record(page, address, payload, revisit[1] if revisit[0] == page else None, date)
                out.write(member)
                digest.update(member)
                records, size = records + 1, size + len(member)
        if out:
            finish()
        yield pd.DataFrame(done, columns=["file", "records", "compressed_bytes", "sha1"])
    # Revisits travel as rows of their own that sort before their pages, so payloads are shuffled once.
    placed = rows.unionByName(revisits, allowMissingColumns=True).withColumn("shard", F.pandas_udf(range_of, "long")("page_id"))
    written = (placed.repartition("shard").sortWithinPartitions("shard", "page_id", F.col("payload").asc_nulls_first(), "url")
               .mapInPandas(write, MANIFEST))
    written.write.mode("errorifexists").parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def parse(member_stream: io.BufferedIOBase) -> Iterator[tuple]:
    """Records of one archive, read front to back."""
    while line := member_stream.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := member_stream.readline().strip()):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        http, _, payload = member_stream.read(int(headers["Content-Length"])).partition(b"\r\n\r\n")
        member_stream.read(4)
        full = int(http.rpartition(b"Content-Length: ")[2])
        refers = headers.get("WARC-Refers-To")
        number = lambda record_id: int(record_id.strip("<>").rpartition(":")[2])
        yield (number(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), None if refers else payload, full,
               headers["WARC-Payload-Digest"].partition(":")[2], headers["WARC-Type"], number(refers) if refers else None)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the files in the manifest: ``page_id, url, payload`` (null
    for revisits), ``payload_bytes`` and ``payload_digest`` of the full payload,
    ``record_type`` and ``refers_to``."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared, top = location(folder)
        names = RECORDS.replace(",", "").split()[::2]
        for batch in batches:
            for name in batch["file"]:
                with shared.open_input_stream(f"{top}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    held, size = [], 0
                    for row in parse(stream):
                        held.append(row)
                        size += row[3]
                        if size > 16 << 20:
                            yield pd.DataFrame(held, columns=names).astype({"refers_to": "Int64"})
                            held, size = [], 0
                    yield pd.DataFrame(held, columns=names).astype({"refers_to": "Int64"})
    files = spark.read.parquet(f"{folder}/manifest").select("file")
    # A given number of tasks: without one, adaptive execution would put all these short names into a single task.
    return files.repartition(max(1, min(files.count(), MOST_READERS))).mapInPandas(read, RECORDS)
