"""WARC archives: writing pages, and a reader that splits large archives.

Each record is a gzip member of its own.  The reader gives every task a range of
bytes.  A task looks for the gzip signature in its range and accepts a candidate
only if it unpacks to a WARC header; from there on, records follow one another.
It reads every record that starts inside its range to the end, even where that
lies beyond the range, so each record is read once whatever the ranges are.

Archives are opened with Arrow's file systems, so they may lie in any store that
Arrow knows (local or shared folders, HDFS, S3).  A writing task that is
repeated writes a new file; only the files of successful tasks are listed.

Null pages have an empty payload; null URLs and ids give records without them.
The id of a record follows from its page_id, so that revisits can refer to it; repeated
rows give records of the same id, and records without a page_id get a random one.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrlabel.llm.textio import read_table
from addrlabel.session import materialize, new_table_path

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 8 << 20
READ_BYTES = 1 << 20
BATCH_BYTES = 16 << 20
UNPACK_BYTES = 64 << 10
TASK_BYTES = 128 << 20    # bytes that one reading task gets in a large collection
LEAST_REVISIT = 1000      # smaller payloads are stored each time
_CONTROL = re.compile(r"[\x00-\x20\x7f]")
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def record_id(page_id: int | None) -> str:
    """The id of a page's record."""
    return f"<urn:uuid:{uuid.uuid4() if page_id is None else uuid.uuid5(uuid.NAMESPACE_OID, str(page_id))}>"


def record_bytes(row: dict) -> bytes:
    """One gzip member for (page_id, url, html, digest, payload_bytes, refers_to), dated by the time of writing."""
    revisit = row["refers_to"] is not None
    body = _HTTP if revisit else _HTTP + (row["html"] or "").encode("utf-8", "surrogatepass")
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", record_id(row["page_id"])),
              ("WARC-Date", f"{dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}"), ("WARC-Payload-Digest", f"sha1:{row['digest']}"), ("Content-Type", "application/http; msgtype=response"),
              ("X-Payload-Length", row["payload_bytes"]), ("Content-Length", len(body))]
    if row["page_id"] is not None:
        fields.append(("X-Page-ID", row["page_id"]))
    if row["url"] is not None:
        fields.append(("WARC-Target-URI", _CONTROL.sub(lambda m: f"%{ord(m[0]):02X}", row["url"])))
    if revisit:
        fields += [("WARC-Refers-To", record_id(row["refers_to"])), ("X-Refers-To-Page-ID", row["refers_to"]),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode("utf-8", "surrogatepass") + body + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one archive per task below ``folder``; returns (path, bytes) of each."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, size = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for k in range(batch.num_rows):
                    member = record_bytes(batch.slice(k, 1).to_pylist()[0])
                    out.write(member)
                    size += len(member)
        if size:
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size]})

    return materialize(pages.mapInArrow(write, "path string, bytes long"))


class _Window:
    """Reads a file forwards and keeps only the bytes not yet used, from ``used`` on in ``data``."""

    def __init__(self, source, start: int):
        self.source, self.at, self.data, self.used = source, start, b"", 0
        source.seek(start)

    def __len__(self) -> int:
        return len(self.data) - self.used

    def more(self) -> bool:
        part = self.source.read(READ_BYTES)
        self.data, self.used = self.data[self.used:] + part, 0
        return bool(part)

    def skip(self, n: int) -> None:
        self.used, self.at = self.used + n, self.at + n

    def first(self, n: int) -> bytes:
        return self.data[self.used:self.used + n]


def starts_record(data: bytes) -> bool:
    """Whether a gzip member that begins here unpacks to a WARC header."""
    try:
        return zlib.decompressobj(31).decompress(data, 5) == b"WARC/"
    except zlib.error:
        return False


def read_range(source, start: int, end: int) -> Iterator[bytes]:
    """The unpacked records that start in [start, end) of an open archive."""
    window, inside = _Window(source, start), False
    while window.at < end:
        while len(window) < 4096 and window.more():
            pass
        if not len(window):
            return
        if not (window.first(len(MAGIC)) == MAGIC and (inside or starts_record(window.first(4096)))):
            inside = False
            found = window.data.find(MAGIC, window.used + 1) - window.used
            window.skip(found if found > 0 else max(1, len(window) - len(MAGIC) + 1))
            continue
        unpacker, parts, inside = zlib.decompressobj(31), [], True
        while not unpacker.eof:
            if not len(window) and not window.more():
                raise ValueError(f"archive ends inside the record at byte {window.at}")
            packed = window.first(UNPACK_BYTES)
            parts.append(unpacker.decompress(packed))
            window.skip(len(packed) - len(unpacker.unused_data))
        yield b"".join(parts)


def parse_record(data: bytes) -> dict:
    """Type, ids, digest and payload of an unpacked record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": int(fields["X-Page-ID"]) if "X-Page-ID" in fields else None, "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"], "refers_to": int(fields["X-Refers-To-Page-ID"]) if revisit else None,
            "stated_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "stated_bytes": int(fields["X-Payload-Length"]), "payload": None if revisit else block.partition(b"\r\n\r\n")[2]}


RECORD = ("page_id long, url string, record_type string, refers_to long, stated_digest string, stated_bytes long, "
          "payload binary")
_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                     ("refers_to", pa.int64()), ("stated_digest", pa.string()), ("stated_bytes", pa.int64()),
                     ("payload", pa.binary())])


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of the archives in (path, bytes), read in ranges of ``range_bytes``.

    The list of ranges is short whatever the archives hold, so the number of tasks follows from their bytes.
    """
    context = archives.sparkSession.sparkContext
    total, ranges_in_all = archives.agg(F.sum("bytes"), F.sum(F.ceil(F.col("bytes") / range_bytes))).first()
    tasks = max(1, min(ranges_in_all or 1, max((total or 0) // TASK_BYTES, 4 * context.defaultParallelism)))
    starts = F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(range_bytes)))
    ranges = archives.where("bytes > 0").select("path", starts.alias("start")).repartition(
        tasks, "path", "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                rows, held = [], 0
                with store.open_input_file(path) as source:
                    for data in read_range(source, row["start"], row["start"] + range_bytes):
                        rows.append(parse_record(data))
                        held += len(data)
                        if held >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, _RECORD)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, _RECORD)

    return ranges.mapInArrow(read, RECORD)


def mark_revisits(pages: DataFrame, least: int = LEAST_REVISIT) -> DataFrame:
    """Add digest, payload_bytes and refers_to: the largest page_id with the same payload, null for itself."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"),
                          F.octet_length(payload).cast("long").alias("payload_bytes"))
    repeated = (hashed.where(F.col("payload_bytes") >= least).groupBy("digest", "payload_bytes")
                .agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return (hashed.join(repeated, ["digest", "payload_bytes"], "left")
            .withColumn("refers_to", F.when(F.coalesce(F.col("page_id") != F.col("last"), F.lit(True)), F.col("last")))
            .drop("last"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives and return what the archives hold, one row per record."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    records = read_archives(write_archives(mark_revisits(pages), new_table_path(spark, "archives")))
    return records.select(
        "page_id", F.coalesce(F.octet_length("payload").cast("long"), "stated_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "stated_digest").alias("payload_digest"), "record_type", "refers_to")
