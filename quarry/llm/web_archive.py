"""Write web pages to WARC archives and read archives in parallel, split anywhere.

Each record is a gzip member of its own.  A reading task gets a byte range, looks for the
gzip magic number, and accepts a place only if it decodes to a WARC header.  It reads every
record that starts within its range, to the end of the last one, so no index is needed and
no record is read twice.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.shared_files import new_file, store
from quarry.session import scratch_path
from quarry.sources.tables import read_table

MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 8 << 20
READ_BYTES = 1 << 18
# Equal payloads of at least so many bytes are stored once.
REVISIT_BYTES = 0
PAGE = "urn:page:"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member: the HTTP response, or for a revisit its header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20]+", "%20", url or ""),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        **({} if refers_to is None else {"WARC-Refers-To": f"<{PAGE}{refers_to}>", "WARC-Profile": IDENTICAL_PAYLOAD}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(header.encode() + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write ``page_id, url, html`` as WARC records; returns ``path, n_bytes, records`` per archive.

    Of equal payloads, the page with the smallest id holds the payload and the others revisit
    it; rows that repeat that page hold it too.  Null html is an empty payload.  Pages without an id
    are stored under an empty one, and hold their payload only if no page with an id does.  Each
    partition writes one archive.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("_sha", F.sha1("payload"))
    shared = (
        rows.where(F.octet_length("payload") >= revisit_bytes)
        .groupBy("_sha")
        .agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where("_n > 1")
    )
    linked = rows.join(shared, "_sha", "left").select(
        "page_id", "url", "payload", F.when(~F.col("_first").eqNullSafe(F.col("page_id")), F.col("_first")).alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, size, records = new_file(folder, ".warc.gz"), 0, 0
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        files, at = store(path)
        with files.open_output_stream(at, compression=None) as out:
            for batch in batches:
                for values in zip(*batch.columns):
                    data = _record(*(v.as_py() for v in values), date)
                    out.write(data)
                    size += len(data)
                    records += 1
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([size]), pa.array([records])], names=["path", "n_bytes", "records"])

    # The list of archives is stored, so that no later step runs the writers again.
    linked.mapInArrow(write, "path string, n_bytes long, records long").write.parquet(f"{folder}/archives.parquet")
    return pages.sparkSession.read.parquet(f"{folder}/archives.parquet")


def _members(path: str, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Offset and content of every WARC record whose gzip member starts in ``[start, end)``."""
    files, at = store(path)
    with files.open_input_file(at) as f:
        f.seek(start)
        offset, data, aligned = start, f.read(READ_BYTES), False
        while offset < end and data:
            if not aligned:
                found = data.find(MAGIC)
                skip = found if found >= 0 else max(1, len(data) - len(MAGIC) + 1)
                offset, data = offset + skip, data[skip:]
                if len(data) < READ_BYTES:
                    data += f.read(READ_BYTES)
                if found < 0:
                    continue
                if offset >= end:
                    return
                try:
                    aligned = zlib.decompressobj(31).decompress(data, 5) == b"WARC/"
                except zlib.error:
                    pass
                if not aligned:
                    offset, data = offset + 1, data[1:]
                    continue
            # Members follow each other, so after the first one no search is needed.
            unpack, parts, size = zlib.decompressobj(31), [], 0
            while True:
                parts.append(unpack.decompress(data))
                size += len(data) - len(unpack.unused_data)
                if unpack.eof:
                    break
                data = f.read(READ_BYTES)
                if not data:
                    raise EOFError(f"{path} ends within the record at {offset}")
            yield offset, b"".join(parts)
            offset, data = offset + size, unpack.unused_data or f.read(READ_BYTES)


def _fields(header: bytes) -> dict[str, str]:
    lines = header.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Records of the archives in ``path, n_bytes``.

    Returns ``path, offset, record_id, record_type, target_uri, refers_to, payload_bytes,
    payload_digest``.  Size and digest are those of the whole payload: measured where the
    record holds it, as declared where it revisits another.
    """
    ranges = archives.where("n_bytes > 0").select(
        "path", "n_bytes", F.explode(F.expr(f"sequence(0L, n_bytes - 1, {split_bytes}L)")).alias("start")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                out = []
                for offset, record in _members(row["path"], row["start"], min(row["start"] + split_bytes, row["n_bytes"])):
                    header, _, rest = record.partition(b"\r\n\r\n")
                    field = _fields(header)
                    http, _, payload = rest[: int(field["content-length"])].partition(b"\r\n\r\n")
                    size, digest = len(payload), payload_digest(payload)
                    if field["warc-type"] == "revisit":
                        size = int(_fields(http)["content-length"])
                        digest = field["warc-payload-digest"].removeprefix("sha1:")
                    ids = (field.get(k, "").strip("<>") or None for k in ("warc-record-id", "warc-refers-to"))
                    record_id, refers_to = ids
                    out.append((row["path"], offset, record_id, field["warc-type"], field.get("warc-target-uri"), refers_to, size, digest))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    text, number = pa.string(), pa.int64()
    names = ["path", "offset", "record_id", "record_type", "target_uri", "refers_to", "payload_bytes", "payload_digest"]
    kinds = [text, number, text, text, text, text, number, text]
    schema = ", ".join(f"{n} {'long' if k == number else 'string'}" for n, k in zip(names, kinds))
    return ranges.repartition(F.col("path"), F.col("start")).mapInArrow(read, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and return what each record holds."""
    archives = write_archives(read_table(spark, data_dir, "pages"), scratch_path(spark, "web-archive"))
    page = lambda c: F.expr(f"try_cast(substring({c}, {len(PAGE) + 1}) AS long)")
    return read_archives(archives).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )
