"""WARC archives: a deterministic writer of sorted, size-bounded shards, and a reader.

Pages are sorted by id and cut into shards at borders that follow from the sizes of all payloads, so
shards follow each other and equal input gives equal files. A page moves once, to its shard's task,
where it meets a note if it revisits another. Tasks write gzip members under temporary names and roll
to a new file by compressed size. The rows of tasks that succeeded name the files to commit; a second
step gives those their final names, and the manifest lists them. Files of lost attempts are never
listed, hence never read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climetric.session import job_dir, shared_dir

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES = "temporary string, path string, records long, bytes long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, " \
          "payload binary"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; Spark writes local ones with a single slash."""
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def _described(pages: DataFrame) -> DataFrame:
    """page_id, url, payload, its size and SHA-1; a null html is an empty payload."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    return pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha1(payload).alias("payload_digest"))


def find_revisits(digests: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """page_id, payload_digest and refers_to of each page that revisits another.

    Of equal payloads of at least ``min_bytes`` the page with the largest id keeps its payload; the
    others refer to it. Pages that share an id keep their payloads alike.
    """
    large = digests.where(F.col("payload_bytes") >= min_bytes).select("page_id", "payload_digest")
    # written first, so that the join below can split the pages of a payload that very many share
    kept = (large.groupBy(F.col("payload_digest")).agg(F.max("page_id").alias("refers_to"), F.count("payload_digest").alias("n"))
            .where("n > 1").select("payload_digest", "refers_to").checkpoint())
    return large.join(kept, "payload_digest").where("refers_to != page_id").select("page_id", "payload_digest", "refers_to")


def _shards(digests: DataFrame, shard_bytes: int, steps: int = 1 << 16) -> tuple[Column, DataFrame]:
    """The step of a page in the range of ids, and a table of at most ``steps`` rows that gives each step's shard.

    Shards follow the order of ids and hold about ``shard_bytes`` of payload. Those of a small table
    are smaller, so that several tasks write.
    """
    low, high, total = digests.agg(F.min("page_id"), F.max("page_id"), F.sum("payload_bytes")).first()
    width = ((high or 0) - (low or 0)) // steps + 1
    step = F.floor((F.col("page_id") - F.lit(low or 0)) / width).alias("step")
    size = min(shard_bytes, max(4_000_000, (total or 0) // 64))
    before = F.sum("bytes").over(Window.orderBy("step")) - F.col("bytes")
    return step, (digests.groupBy(step).agg(F.sum("payload_bytes").alias("bytes"))
                  .select("step", F.floor(before / size).cast("int").alias("shard")))


def _record(page: dict, date: str) -> bytes:
    """One WARC record with regenerated HTTP and WARC headers."""
    response = page["refers_to"] is None
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {page['payload_bytes']}\r\n\r\n").encode() + (page["payload"] or b"")
    digest = lambda raw: "sha1:" + base64.b32encode(raw).decode()
    headers = {
        "WARC-Type": "response" if response else "revisit",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or f"urn:page:{page['page_id']}", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": digest(bytes.fromhex(page["payload_digest"])),
        "WARC-Block-Digest": digest(hashlib.sha1(block).digest()),
    }
    if not response:
        headers |= {"WARC-Refers-To": f"<urn:page:{page['refers_to']}>", "WARC-Profile": REVISIT_PROFILE}
    headers |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    return "WARC/1.1\r\n{}\r\n\r\n".format("\r\n".join(f"{k}: {v}" for k, v in headers.items())).encode() \
        + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z",
                   file_bytes: int = 64_000_000, shard_bytes: int = 256_000_000) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as WARC files below ``folder``; returns the manifest.

    Args:
        folder: a new folder that every executor reaches. Its ``manifest`` is a Parquet table of
            path, records and bytes, and exists only once all files are in place.
        date: WARC-Date of every record, given so that equal pages make equal files.
        file_bytes: compressed size from which on a new file begins.
        shard_bytes: payload that one task writes, about.

    Rows without a page_id are left out.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        store.create_dir(f"{root}/temporary", recursive=True)
        attempt, out, done, shard, files, notes = uuid.uuid4().hex, None, [], None, 0, {}

        def close():
            out.close()
            done.append((f"temporary/{attempt}-{name}", name, *at))

        for batch in batches:
            for k in range(batch.num_rows):
                page = {n: batch.column(i)[k].as_py() for i, n in enumerate(batch.schema.names)}
                if page["refers_to"] is not None:  # a note on the next page
                    notes[page["page_id"], page["payload_digest"]] = page["refers_to"]
                    continue
                page["refers_to"] = notes.get((page["page_id"], page["payload_digest"]))
                notes = {n: to for n, to in notes.items() if n[0] == page["page_id"]}
                if page["refers_to"] is not None:
                    page["payload"] = None
                if out is not None and (page["shard"] != shard or at[1] >= file_bytes):
                    close()
                    out = None
                if page["shard"] != shard:
                    shard, files = page["shard"], 0
                if out is None:
                    name = f"pages-{shard:06d}-{files:05d}.warc.gz"
                    out, at, files = store.open_output_stream(f"{root}/temporary/{attempt}-{name}", compression=None), [0, 0], files + 1
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)  # a gzip member of its own for each record
                data = packer.compress(_record(page, date)) + packer.flush()
                out.write(data)
                at = [at[0] + 1, at[1] + len(data)]
        if out is not None:
            close()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["temporary", "path", "records", "bytes"])

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        for batch in batches:
            for source, target in zip(batch.column("temporary").to_pylist(), batch.column("path").to_pylist()):
                # a repeated attempt finds the file moved already
                if store.get_file_info(f"{root}/{source}").type != fs.FileType.NotFound:
                    store.move(f"{root}/{source}", f"{root}/{target}")
            yield batch

    spark = pages.sparkSession
    shared_dir(spark)
    described = _described(pages.where(F.col("page_id").isNotNull()))
    described.select("page_id", "payload_bytes", "payload_digest").write.parquet(f"{folder}/digests")
    digests = spark.read.schema("page_id long, payload_bytes long, payload_digest string").parquet(f"{folder}/digests")
    step, shards = _shards(digests, shard_bytes)
    rows = (described.unionByName(find_revisits(digests), allowMissingColumns=True).withColumn("step", step)
            .join(F.broadcast(shards), "step").drop("step"))  # at most 65,536 rows
    ordered = rows.repartition("shard").sortWithinPartitions("shard", "page_id", F.col("refers_to").isNull(), "url", "payload_digest")
    ordered.mapInArrow(write, FILES).write.parquet(f"{folder}/written")
    written = spark.read.schema(FILES).parquet(f"{folder}/written")
    written.mapInArrow(commit, FILES).select("path", "records", "bytes").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _members(stream, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The content of each gzip member of a stream."""
    data, packer, parts = stream.read(chunk), zlib.decompressobj(31), []
    while data:
        parts.append(packer.decompress(data))
        data = packer.unused_data
        if packer.eof:
            yield b"".join(parts)
            packer, parts = zlib.decompressobj(31), []
        data = data or stream.read(chunk)


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(headers["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    page = lambda name: int(headers[name].removeprefix("<urn:page:").removesuffix(">"))
    if headers["WARC-Type"] == "revisit":  # size and digest describe the payload it refers to
        size = int(http.decode().rpartition("Content-Length: ")[2])
        digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        return page("WARC-Record-ID"), headers["WARC-Target-URI"], "revisit", page("WARC-Refers-To"), size, digest, None
    return (page("WARC-Record-ID"), headers["WARC-Target-URI"], "response", None, len(payload),
            hashlib.sha1(payload).hexdigest(), payload)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all files in the manifest of ``folder``; a revisit has no payload of its own.

    Sizes and digests of responses are computed from the payload read. Each file streams through
    one task, a record at a time.
    """
    names = [f.split()[0] for f in RECORDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, held = [], 0
                with store.open_input_stream(f"{root}/{path}", compression=None) as stream:
                    for record in _members(stream):
                        rows.append(_parse(record))
                        held += len(record)
                        if held > 8_000_000:
                            yield pack(rows)
                            rows, held = [], 0
                if rows:
                    yield pack(rows)

    files = spark.read.schema("path string, records long, bytes long").parquet(f"{folder}/manifest").select("path")
    # a stated number, else names are so small that all would go to one task
    return files.repartition(min(10_000, max(1, files.count())), "path").mapInArrow(read, RECORDS)


def archive_report(pages: DataFrame) -> DataFrame:
    """Write pages to archives in the shared folder, read them back and describe each record."""
    folder = job_dir(pages.sparkSession, "archives")
    write_archives(pages, folder)
    return read_archives(pages.sparkSession, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
