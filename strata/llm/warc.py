"""Web archives: write pages as sharded WARC files, and read them back.

Records are ordered by page id and cut into shards at fixed amounts of payload, so the files of a
table are the same on every run and cluster. Each record is a gzip member, compressed before the
shuffle. A shard's task appends members to a file under a temporary name, starts another file at a
size limit, and renames each finished one; the manifest, written last, lists the files that count.
A payload that an earlier page has already is written as a revisit of that page.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.shared import join_groups, shared_folder, stored
from strata.llm.word_arrays import quoted

#: Payload bytes of one shard, before compression.
SHARD_BYTES = 128 << 20
#: Compressed bytes after which a shard starts its next file.
FILE_BYTES = 64 << 20
_RECORD_ID = "tag:strata,2025:page/"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MEMBERS = "shard int, id string, digest string, place int, member binary"
RECORDS = "record_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string"


def base32_digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page: str | None, url: str | None, date: str, digest: str, size: int, body: bytes, first: str | None = None) -> bytes:
    """One WARC record as a gzip member; with `first` a revisit, which has no body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + body
    name = lambda x: f"<{_RECORD_ID}{'' if x is None else quote(x)}>"
    fields = {
        "WARC-Type": "revisit" if first is not None else "response",
        "WARC-Record-ID": name(page),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{base32_digest(http)}",
        "WARC-Profile": _PROFILE if first is not None else None,
        "WARC-Refers-To": name(first) if first is not None else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(http)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    press = zlib.compressobj(6, zlib.DEFLATED, 31)
    return press.compress(head.encode() + http + b"\r\n\r\n") + press.flush()


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    date: str = "2025-01-01T00:00:00Z",
    revisit_from: int = 0,
    shard_bytes: int = SHARD_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per page into `folder`, a new folder that all executors share.

    Returns the manifest (`file`, `records`, `bytes`, `sha256`), which is also stored there. A null
    html is an empty payload. Of equal payloads of at least `revisit_from` bytes the smallest id
    holds the response and the others revisit it. Rows that share an id are all written; rows
    without an id are written first and never referred to.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.col(quoted(page_id)).alias("key"), F.col(quoted(page_id)).cast("string").alias("id"),
        F.col(quoted(url)).cast("string").alias("url"), F.coalesce(F.col(quoted(html)).cast("string"), F.lit("")).alias("html"),
    )
    sizes = stored(
        rows.select("key", "id", "url", F.octet_length("html").cast("long").alias("size"), F.sha1(F.col("html").cast("binary")).alias("sha"))
        .repartitionByRange("key").sortWithinPartitions("key", "sha").withColumn("part", F.spark_partition_id()),
        "warc-sizes",
    )
    starts = _shard_starts(sizes, shard_bytes)
    first = sizes.where(F.col("size") >= revisit_from).groupBy("sha").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null")
    revisits = join_groups(sizes, first.select("sha", F.col("first").cast("string").alias("first")), "sha", "id").where("first is not null and not id <=> first")
    order = pages.select(F.col(quoted(page_id))).schema[0].dataType

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = np.searchsorted(starts, _sortable(batch.column(0)), side="right").clip(1) - 1 if len(starts) else np.zeros(len(batch))
            part, held = [], 0
            for number, page, link, body, size, sha, refers in zip(shard, *(batch.column(i).to_pylist() for i in range(1, 7))):
                data = (body or "").encode()
                digest = base32_digest(data) if refers is None else base64.b32encode(bytes.fromhex(sha)).decode()
                part.append((int(number), page, digest, int(refers is None), record(page, link, date, digest, len(data) if refers is None else size, data, refers)))
                held += len(part[-1][-1])
                if held > 8 << 20:
                    yield _batch(part, _ARROW_MEMBERS)
                    part, held = [], 0
            yield _batch(part, _ARROW_MEMBERS)

    none = lambda kind: F.lit(None).cast(kind)
    both = [
        rows.select("key", "id", "url", "html", none("long").alias("size"), none("string").alias("sha"), none("string").alias("first")),
        revisits.select("key", "id", "url", none("string").alias("html"), "size", "sha", "first"),
    ]
    made = both[0].mapInArrow(members, _MEMBERS).unionAll(both[1].mapInArrow(members, _MEMBERS))
    rank = F.col("id").cast(order)
    sorted_members = made.repartition(max(1, len(starts)), "shard").sortWithinPartitions("shard", rank, "digest", "place", "member")
    manifest = sorted_members.mapInArrow(_appender(folder, file_bytes), "file string, records long, bytes long, sha256 string")
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


_ARROW_MEMBERS = pa.schema([("shard", pa.int32()), ("id", pa.string()), ("digest", pa.string()), ("place", pa.int32()), ("member", pa.binary())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)


def _sortable(keys: pa.Array) -> np.ndarray:
    """Ids for a binary search: numbers as they are, others as UTF-8; a null sorts first."""
    if pa.types.is_integer(keys.type):
        return keys.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
    return np.array([(x or "").encode() for x in keys.cast(pa.string()).to_pylist()], object)


def _shard_starts(sizes: DataFrame, shard_bytes: int) -> np.ndarray:
    """The smallest id of each shard; `sizes` is stored in id order with its partition numbers."""
    parts = sizes.groupBy("part").agg(F.sum("size").alias("bytes"))
    before = parts.select("part", (F.sum("bytes").over(Window.orderBy("part")) - F.col("bytes")).alias("before"))
    running = F.sum("size").over(Window.partitionBy("part").orderBy("key", "sha")) - F.col("size") + F.col("before")
    shards = sizes.join(F.broadcast(before), "part").select("key", F.floor(running / shard_bytes).alias("shard"))
    return np.sort(_sortable(shards.groupBy("shard").agg(F.min("key").alias("key")).select("key").toArrow()["key"].combine_chunks()))


def _appender(folder: str, file_bytes: int):
    """Appends sorted members to files; a revisit stands before the response that it replaces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{top}/archives", recursive=True)
        store.create_dir(f"{top}/unfinished", recursive=True)
        attempt = TaskContext.get().taskAttemptId()
        done: list[tuple] = []
        shard, file, replaced = None, None, None

        def close():
            out.close()
            store.move(f"{top}/unfinished/{name}.{attempt}", f"{top}/archives/{name}")
            done.append((name, records, size, sha.hexdigest()))

        for batch in batches:
            for number, page, digest, place, member in zip(*(c.to_pylist() if c.type != pa.binary() else c for c in batch.columns)):
                if place == 0:
                    replaced = (page, digest)
                elif replaced == (page, digest):
                    continue
                if number != shard:
                    following = 0
                if file is not None and (number != shard or size >= file_bytes):
                    close()
                    file = None
                if file is None:
                    name = f"pages-{number:06d}-{following:04d}.warc.gz"
                    file = out = store.open_output_stream(f"{top}/unfinished/{name}.{attempt}", compression=None)
                    shard, following, records, size, sha = number, following + 1, 0, 0, hashlib.sha256()
                data = member.as_py()
                out.write(data)
                sha.update(data)
                records, size = records + 1, size + len(data)
        if file is not None:
            close()
        yield _batch(done, pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())]))

    return run


def read_warc(spark: SparkSession, folder: str, *, payload: bool = True) -> DataFrame:
    """One row per record of the files in the manifest, with `payload` on request.

    `payload_bytes` and `payload_digest` describe the full payload, also of a revisit, whose
    `payload` is null. A response that does not match its digest raises an error.
    """
    schema = RECORDS + (", payload binary" if payload else "")
    arrow = pa.schema([(x.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[x.split()[1]]) for x in schema.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                part, held = [], 0
                with store.open_input_stream(f"{top}/archives/{name}", compression=None) as stream:
                    for row in map(_parse, _members(stream)):
                        part.append(row if payload else row[:-1])
                        held += 500 + (len(row[-1] or b"") if payload else 0)
                        if held > 8 << 20:
                            yield _batch(part, arrow)
                            part, held = [], 0
                yield _batch(part, arrow)

    files = spark.read.parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(1, files.count()), "file").mapInArrow(run, schema)


def _members(stream) -> Iterator[bytes]:
    press, parts = zlib.decompressobj(31), []
    while chunk := stream.read(1 << 20):
        while chunk:
            parts.append(press.decompress(chunk))
            chunk = press.unused_data
            if press.eof:
                yield b"".join(parts)
                press, parts = zlib.decompressobj(31), []
    if any(parts):
        raise ValueError("the archive ends within a record")


def _parse(data: bytes) -> tuple:
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, body = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    page = lambda field: unquote(fields[field][len(_RECORD_ID) + 1 : -1]) or None if field in fields else None
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and base32_digest(body) != digest:
        raise ValueError(f"{fields['WARC-Record-ID']} does not match its digest")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    url = fields.get("WARC-Target-URI")
    return page("WARC-Record-ID"), url, kind, page("WARC-Refers-To"), size, digest, body if kind == "response" else None


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, and report each record as the archives give it back."""
    folder = shared_folder(spark, "warc")
    write_warc(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return read_warc(spark, folder, payload=False).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"),
    )
