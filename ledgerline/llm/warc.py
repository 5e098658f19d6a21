"""Web archives (WARC 1.1) with an index, and reading selected records through it.

Every task writes its pages to archive files of its own, each record a gzip
member that can be read by itself. While writing it notes offset, length, URL
and payload digest of every record; these notes are the index, a Parquet table
next to the archives. Reading starts from the index: the chosen records are
sorted by file and offset, and neighbouring byte ranges are read together.

Pages with equal payloads are stored once: the page with the smallest id holds
the payload in a ``response`` record, the others are ``revisit`` records that
refer to it.

The archive folder may be on any file system that pyarrow opens by URI and
that all executors share. A task that is run again writes new files; the index
only knows those of the attempt that counted.
"""

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.components import join_apart

#: A new archive file is begun beyond this size.
FILE_BYTES = 1 << 30
#: Ranges closer than this are read together, up to the second size.
GAP_BYTES = 1 << 16
READ_BYTES = 4 << 20
#: Compressing harder than this takes more time than the smaller files save.
LEVEL = 3
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "page_id long, url string, digest string, record_type string, file string, offset long, length long"
RECORD = (
    "page_id long, url string, record_type string, refers_to long, stated_digest string, stated_bytes long, payload binary"
)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder) if ":" in folder else f"file://{folder}")


def _record(page: dict, date: str) -> bytes:
    """One record: headers, then an HTTP response, whose body a revisit leaves out."""
    payload = b"" if page["refers_to"] is not None else (page["html"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['bytes']}\r\n\r\n".encode()
    headers = [
        "WARC/1.1",
        f"WARC-Type: {page['record_type']}",
        f"WARC-Record-ID: <urn:page:{'' if page['page_id'] is None else page['page_id']}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{page['digest']}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(http) + len(payload)}",
    ]
    if page["url"] is not None:
        headers.append(f"WARC-Target-URI: {quote(page['url'], safe=':/?#[]@!$&()*+,;=%~' + chr(39))}")
    if page["refers_to"] is not None:
        headers += [f"WARC-Refers-To: <urn:page:{page['refers_to']}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(LEVEL, wbits=31)
    return packer.compress(data) + packer.flush()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 100) -> DataFrame:
    """Write one record per page under ``folder``, and return the stored index.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null html is an empty
    payload, a null url gives a record without one. Payloads under
    ``least_bytes`` are always stored. Rows that repeat an id and payload are
    written alike. A null id never holds a payload for others.
    """
    spark = pages.sparkSession
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    known = pages.select(
        "page_id", "url", "html", F.sha2(body, 256).alias("digest"), F.octet_length(body).cast("long").alias("bytes")
    )
    shared = (
        known.where(F.col("bytes") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    revisits = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    to_write = (
        join_apart(known, shared, "digest", "left")
        .withColumn("refers_to", F.when(revisits, F.col("first")))
        .withColumn("record_type", F.when(revisits, "revisit").otherwise("response"))
        .withColumn("html", F.when(~revisits, F.col("html")))
        .drop("first")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            if not len(batch):
                continue
            notes = []
            for n in range(len(batch)):
                page = {c: batch[c][n].as_py() for c in batch.schema.names}
                if out is None or offset >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                record = _gzip(_record(page, date))
                out.write(record)
                notes.append([*(page[c] for c in ("page_id", "url", "digest", "record_type")), name, offset, len(record)])
                offset += len(record)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*notes), [pa.int64(), *[pa.string()] * 4, pa.int64(), pa.int64()])],
                [field.split()[0] for field in INDEX.split(", ")],
            )
        if out is not None:
            out.close()

    to_write.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def _parse(record: bytes) -> tuple:
    """The fields of ``RECORD`` of one unpacked record."""
    head, _, block = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(x) if (x := headers.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    stated = int(re.search(rb"Content-Length: (\d+)", http)[1])
    revisit = headers["WARC-Type"] == "revisit"
    return (
        page("WARC-Record-ID"), headers.get("WARC-Target-URI"), headers["WARC-Type"], page("WARC-Refers-To"),
        headers["WARC-Payload-Digest"].removeprefix("sha256:"), stated, None if revisit else payload,
    )


def read_records(chosen: DataFrame, folder: str) -> DataFrame:
    """The archived records of the chosen index rows.

    A revisit has a null payload; its stated digest and size are those of the
    payload it refers to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        names = [field.split()[0] for field in RECORD.split(", ")]
        name, source = None, None
        for batch in batches:
            ranges = list(zip(*(batch[c].to_pylist() for c in ("file", "offset", "length"))))
            at = 0
            while at < len(ranges):
                file, begin, length = ranges[at]
                end, last = begin + length, at + 1
                while last < len(ranges):  # the next range joins this read if it is near in the same file
                    other, offset, length = ranges[last]
                    if other != file or offset > end + GAP_BYTES or offset + length > begin + READ_BYTES:
                        break
                    end, last = max(end, offset + length), last + 1
                if file != name:
                    name, source = file, store.open_input_file(f"{root}/{file}")
                data = source.read_at(end - begin, begin)
                records = [
                    _parse(zlib.decompress(data[offset - begin : offset - begin + length], wbits=31))
                    for _, offset, length in ranges[at:last]
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*records), types)], names)
                at = last

    ordered = chosen.select("file", "offset", "length").repartitionByRange("file", "offset")
    return ordered.sortWithinPartitions("file", "offset").mapInArrow(read, RECORD)
