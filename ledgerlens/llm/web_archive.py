"""Web archives (WARC) that can be read record by record.

Pages are first written as archives that are one gzip stream from end to end, as
many crawlers leave them: to read one record, everything before it has to be
inflated. The normaliser inflates such a file once, writes every record as a
gzip member of its own, and lists the members' places in a sidecar index, so
readers can seek. It takes any gzip-compressed WARC file, members or not.

Pages with equal payloads of at least MIN_REVISIT_BYTES are stored once: the one
with the smallest page_id is the response, the others are revisit records that refer to it.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.files import complete_file, open_input
from ledgerlens.operators.joins import lookup
from ledgerlens.sources.storage import new_work_dir
from ledgerlens.sources.tables import table_path

MIN_REVISIT_BYTES = 100
# Uncompressed bytes after which a writer begins its next archive.
ARCHIVE_BYTES = 64 << 20
CHUNK = 1 << 20
# Compressed bytes inflated at a time; what lies behind a member's end in them is copied once more.
PIECE = 1 << 14
_RECORD_ID = "urn:page:"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

RECORDS = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, url string, payload binary"


def page_records(pages: DataFrame) -> DataFrame:
    """Decide each page's record: page_id, url, digest, size, refers_to, payload (null for revisits).

    Null html is the empty payload. Of pages that share a page_id and payload all are responses.
    """
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed = pages.select("page_id", "url", F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("size"), html.alias("payload"))
    repeated = (
        hashed.filter(F.col("size") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    spark = pages.sparkSession
    folder = new_work_dir(spark, "repeated-pages")
    repeated.write.parquet(folder)
    known = lookup(hashed, spark.read.parquet(folder), "digest")
    refers_to = F.when(F.col("first_id") != F.col("page_id"), F.col("first_id"))
    return known.select(
        "page_id", "url", "digest", "size", refers_to.alias("refers_to"), F.when(refers_to.isNull(), F.col("payload")).alias("payload")
    )


def record_bytes(row: dict) -> bytes:
    """One WARC record. Control characters and spaces in a URL are escaped."""
    revisit = row["refers_to"] is not None
    block = b"" if revisit else _HTTP % row["size"] + row["payload"]
    head = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<{_RECORD_ID}{'' if row['page_id'] is None else row['page_id']}>"),
        ("WARC-Payload-Digest", f"sha256:{row['digest']}"),
        ("X-Payload-Length", str(row["size"])),
    ]
    if row["url"] is not None:
        head.append(("WARC-Target-URI", "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in row["url"])))
    if revisit:
        head.append(("WARC-Refers-To", f"<{_RECORD_ID}{row['refers_to']}>"))
        head.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    else:
        head.append(("Content-Type", "application/http; msgtype=response"))
    head.append(("Content-Length", str(len(block))))
    lines = "".join(f"{name}: {value}\r\n" for name, value in head)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write records (of page_records) as archives of a single gzip stream each; returns their paths."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for start in range(0, batch.num_rows, 100) for row in batch.slice(start, 100).to_pylist())
        part, number, row = TaskContext.get().partitionId(), 0, next(rows, None)
        while row is not None:
            path, size, packer = f"{folder}/pages-{part:06d}-{number:04d}.warc.gz", 0, zlib.compressobj(1, wbits=31)
            with complete_file(path) as out:
                while row is not None and size < archive_bytes:
                    record = record_bytes(row)
                    size += len(record)
                    out.write(packer.compress(record))
                    row = next(rows, None)
                out.write(packer.flush())
            number += 1
            yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])

    return records.mapInArrow(write, "path string")


class _Inflated:
    """The uncompressed bytes of a gzip file, whatever its members, read once from front to end.

    Positions move over the buffers, so a record costs a copy of its own bytes, not of all that is held.
    """

    def __init__(self, file):
        self.file, self.inflate = file, None
        self.packed, self.fed = b"", 0
        self.held, self.at = b"", 0

    def _more(self) -> bool:
        if self.fed == len(self.packed):
            self.packed, self.fed = self.file.read(CHUNK), 0
            if not self.packed:
                if self.inflate and not self.inflate.eof:
                    raise EOFError("the gzip stream is cut off")
                return False
        if not self.inflate or self.inflate.eof:
            self.inflate = zlib.decompressobj(31)
        piece = self.packed[self.fed : self.fed + PIECE]
        self.held, self.at = self.held[self.at :] + self.inflate.decompress(piece, CHUNK), 0
        self.fed += len(piece) - len(self.inflate.unconsumed_tail or self.inflate.unused_data)
        return True

    def until(self, mark: bytes) -> bytes:
        """Everything up to and including `mark`; empty at the end of the file."""
        while (end := self.held.find(mark, self.at)) < 0:
            if not self._more():
                if self.at < len(self.held):
                    raise EOFError("the archive ends inside a record's head")
                return b""
        start, self.at = self.at, end + len(mark)
        return self.held[start : self.at]

    def take(self, size: int) -> Iterator[bytes]:
        while size:
            if self.at == len(self.held) and not self._more():
                raise EOFError("the archive ends inside a record")
            start, self.at = self.at, min(self.at + size, len(self.held))
            size -= self.at - start
            yield self.held[start : self.at]


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


def normalise_archive(path: str, target: str) -> int:
    """Rewrite one archive with a gzip member per record, and `target`.index beside it.

    The index has a JSON line per record: its id, and the offset and length of its
    member. Records pass through in pieces, so memory does not depend on their size.
    """
    index, offset = [], 0
    with open_input(path) as source, complete_file(target) as out:
        archive = _Inflated(source)
        while head := archive.until(b"\r\n\r\n"):
            fields, packer, length = _fields(head), zlib.compressobj(6, wbits=31), 0
            length += out.write(packer.compress(head))
            for piece in archive.take(int(fields["content-length"]) + 4):
                length += out.write(packer.compress(piece))
            length += out.write(packer.flush())
            index.append({"id": fields.get("warc-record-id"), "offset": offset, "length": length})
            offset += length
    with complete_file(f"{target}.index") as out:
        out.write("".join(json.dumps(entry) + "\n" for entry in index).encode())
    return len(index)


def _one_by_one(archives: DataFrame) -> DataFrame:
    """Paths over as many partitions as files, so that Spark does not read them all in one task."""
    return archives.select("path").repartition(max(archives.count(), 1), "path")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Normalise archives (path), one file per task at a time; returns path and records of the new files."""

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            target = f"{folder}/{path.rsplit('/', 1)[1]}"
            count = normalise_archive(path, target)
            yield pa.RecordBatch.from_arrays([pa.array([target]), pa.array([count])], ["path", "records"])

    return _one_by_one(archives).mapInArrow(normalise, "path string, records long")


def read_record(member: bytes) -> dict:
    """A row of RECORDS from one gzip member. A response's size and digest are taken from its payload."""
    head, _, block = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = _fields(head)
    block = block[: int(fields["content-length"])]
    number = lambda name: int(fields[name].strip("<>").removeprefix(_RECORD_ID) or 0) if name in fields else None
    row = {"page_id": number("warc-record-id"), "record_type": fields["warc-type"], "refers_to": number("warc-refers-to")}
    row |= {"url": fields.get("warc-target-uri"), "payload": None}
    if fields["warc-record-id"] == f"<{_RECORD_ID}>":
        row["page_id"] = None
    if fields["warc-type"] == "revisit":
        size, digest = int(fields["x-payload-length"]), fields["warc-payload-digest"].removeprefix("sha256:")
    else:
        row["payload"] = block.partition(b"\r\n\r\n")[2]
        size, digest = len(row["payload"]), hashlib.sha256(row["payload"]).hexdigest()
    return row | {"payload_bytes": size, "payload_digest": digest}


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read normalised archives (path) through their indexes: the columns of RECORDS."""
    schema = pa.schema(
        [("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
         ("payload_digest", pa.string()), ("url", pa.string()), ("payload", pa.binary())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            with open_input(f"{path}.index") as file:
                index = [json.loads(line) for line in file.read().splitlines()]
            with open_input(path) as file:
                for start in range(0, len(index), 200):
                    rows = []
                    for entry in index[start : start + 200]:
                        file.seek(entry["offset"])
                        row = read_record(file.read(entry["length"]))
                        rows.append(row if with_payload else row | {"payload": None})
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return _one_by_one(archives).mapInArrow(read, RECORDS)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, html) as normalised archives under `folder`; path and records of each."""
    spark = pages.sparkSession
    write_archives(page_records(pages), f"{folder}/streams").write.parquet(f"{folder}/written")
    normalised = normalise_archives(spark.read.parquet(f"{folder}/written"), f"{folder}/archives")
    normalised.write.parquet(f"{folder}/normalised")
    return spark.read.parquet(f"{folder}/normalised")


def run_web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages of a folder, read the archives back and list their records."""
    archives = archive_pages(spark.read.parquet(table_path(folder, "pages")), new_work_dir(spark, "web-archive"))
    return read_archives(archives, with_payload=False).drop("url", "payload")
