"""Write web pages as WARC archives, and read them back.

Pages are put in order of page_id and dealt to shards by running total of payload bytes, so
equal inputs give equal archives however Spark cuts its tasks. Each shard is written by one task,
a gzip member for each record, and starts a new file when the compressed size is reached. A file
gets its final name only when it is complete, and counts only once the manifest, written last,
lists it: a task that is lost or runs twice leaves nothing that a reader would see.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.staging import staged, with_running_totals
from eventide.session import job_folder

SHARD_BYTES, FILE_BYTES = 32 << 20, 16 << 20
#: Payloads of fewer bytes are written in full each time.
LEAST_SHARED = 100
DATE = "1970-01-01T00:00:00Z"
MANIFEST = "file string, shard bigint, records bigint, bytes bigint, sha256 string"
RECORDS = "page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'page:{page_id}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """A response, or a revisit of page ``first`` that leaves out the payload. The HTTP header has its length."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += payload if first is None else b""
    fields = {"WARC-Type": "response" if first is None else "revisit", "WARC-Date": date,
              "WARC-Target-URI": re.sub(r"[\s\x00-\x1f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank"),
              "WARC-Payload-Digest": f"sha256:{digest}", "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}"}
    if page_id is None:
        fields["WARC-Record-ID"] = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{url} {digest}')}>"
    else:
        fields |= {"WARC-Record-ID": record_id(page_id), "X-Page-ID": page_id}
    if first is not None:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": record_id(first), "X-Refers-To-Page-ID": first}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


class RollingFile:
    """Numbered archive files of one shard; each is renamed when it is complete."""

    def __init__(self, folder: str, shard: int, limit: int):
        self.store, self.root = fs.FileSystem.from_uri(folder)
        self.shard, self.limit, self.number, self.stream = shard, limit, 0, None

    def write(self, data: bytes) -> None:
        if self.stream is None:
            self.temporary = f"{self.root}/_writing-{uuid.uuid4().hex}"
            self.stream, self.records, self.bytes, self.sha = self.store.open_output_stream(self.temporary), 0, 0, hashlib.sha256()
        member = gzip.compress(data, 6, mtime=0)
        self.stream.write(member)
        self.sha.update(member)
        self.records, self.bytes = self.records + 1, self.bytes + len(member)

    def full(self) -> bool:
        return self.stream is not None and self.bytes >= self.limit

    def close(self) -> Iterator[tuple]:
        """Give the open file its name, and yield its line of the manifest."""
        if self.stream is not None:
            self.stream.close()
            self.stream, name = None, f"pages-{self.shard:06d}-{self.number:04d}.warc.gz"
            self.store.move(self.temporary, f"{self.root}/{name}")
            self.number += 1
            yield name, self.shard, self.records, self.bytes, self.sha.hexdigest()


def write_archives(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES, date: str = DATE) -> DataFrame:
    """Write pages (page_id, url, html) to ``folder``, which all executors reach, and return the manifest.

    Of pages with equal payloads of at least LEAST_SHARED bytes, the smallest page_id has the
    payload and the others refer to it; rows that repeat that page are responses too. Null html
    is an empty payload. A null page_id sorts first, and never refers or is referred to. An
    empty table gives an empty manifest; other columns are ignored.
    """
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    sizes = staged(rows.groupBy("page_id", "digest").agg(F.sum(F.length("payload")).alias("bytes"), F.max(F.length("payload")).alias("size")),
                   "archive-sizes")
    shared = sizes.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    order = [F.col("page_id").asc_nulls_first(), F.col("digest")]
    placed = with_running_totals(sizes, order, {"upto": F.col("bytes")}, "archive-order").join(shared, "digest", "left").select(
        "page_id", "digest", F.floor((F.col("upto") - F.col("bytes")) / shard_bytes).alias("shard"),
        F.when(F.col("first") < F.col("page_id"), F.col("first")).alias("first"))
    placed = staged(placed, "archive-places")
    # The first page of each shard: one number for SHARD_BYTES of payload.
    opening = np.sort(placed.where("page_id IS NOT NULL").groupBy("shard").agg(F.min("page_id").alias("id")).toPandas()["id"].to_numpy("int64"))

    @F.pandas_udf("bigint")
    def shard_of(page_id: pd.Series) -> pd.Series:
        known = page_id.notna().to_numpy()
        return pd.Series(np.where(known, np.maximum(np.searchsorted(opening, page_id.fillna(0).to_numpy("int64"), "right") - 1, 0), 0))

    # What a page refers to travels ahead of the page, so payloads move once and are never joined.
    notes = placed.select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"), "digest", "first")
    dealt = rows.withColumn("first", F.lit(None).cast("bigint")).unionByName(notes).withColumn("shard", shard_of("page_id")).repartition(
        "shard").sortWithinPartitions("shard", *order, F.col("payload").isNotNull(), "url")
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1], recursive=True)

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done, out, first = [], None, None
        for batch in batches:
            batch = batch.astype({"page_id": "Int64", "first": "Int64"})
            for row in batch.itertuples(index=False):
                if out is None or out.shard != row.shard:
                    done += out.close() if out else ()
                    out = RollingFile(folder, row.shard, file_bytes)
                elif out.full():
                    done += out.close()
                if row.payload is None:
                    first = None if pd.isna(row.first) else int(row.first)
                    continue
                page_id = None if pd.isna(row.page_id) else int(row.page_id)
                out.write(record(page_id, row.url, bytes(row.payload), row.digest, first, date))
        done += out.close() if out else ()
        yield pd.DataFrame(done, columns=["file", "shard", "records", "bytes", "sha256"])

    return staged(dealt.mapInPandas(written, MANIFEST), "archive-manifest")


def records_of(stream) -> Iterator[tuple]:
    """The records of an open archive, in the order of RECORDS. A payload that does not fit its digest is an error."""
    while line := stream.readline():
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        head, _, payload = block.partition(b"\r\n\r\n")
        digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"]
        if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        number = {name: int(fields[name]) if name in fields else None for name in ("X-Page-ID", "X-Refers-To-Page-ID")}
        yield (number["X-Page-ID"], fields["WARC-Target-URI"], payload if kind == "response" else None,
               int(re.search(rb"Content-Length: (\d+)", head)[1]), digest, kind, number["X-Refers-To-Page-ID"])


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """All records of the files that the manifest lists; see RECORDS for the columns."""
    names = [part.split(" ")[0] for part in RECORDS.split(", ")]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["file"]:
                rows, held = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    for row in records_of(stream):
                        rows.append(row)
                        held += len(row[2] or b"")
                        if held > 4 << 20:
                            yield frame(rows)
                            rows, held = [], 0
                yield frame(rows)

    files = manifest.select("file")  # a row for each archive, so Spark would read them all in one task
    return files.repartition(max(files.count(), 1)).mapInPandas(read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives in the shared folder, and report each record as read back."""
    folder = job_folder(spark, "archives")
    manifest = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archives(manifest, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
