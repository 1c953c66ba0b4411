"""Conversion of legacy ARC web archives to WARC, and reading the result back.

An ARC file starts with a version block whose second line gives the version and whose third one names the
fields of each record's header line; version 1 has five fields, version 2 ten. Records are cut
out by their declared lengths, so their content never matters. The converter derives what WARC asks
for: a record id from the record's place and content, the date in ISO form, the type and the
SHA-1 digest of the payload (the body of an HTTP response, else the whole record).

Of records with equal payloads of at least ``min_bytes``, the one in the last file by name stays a
response; the others become revisits that refer to it and hold no payload. A record cut short by
the end of its file is kept and marked as truncated. Null or empty files have no records. Spaces inside a URL belong to
it. Where no header line can be read, as after a wrong length, reading goes on at the next one; the bytes skipped are
reported with the record that follows. Archives and WARC files may be compressed, as a whole
or record by record. Equal files under one name give records with equal ids.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ruletag.llm.tables import stored
from ruletag.plans.workspace import new_work_dir

END = "\r\n\r\n"
RECORDS_PER_FILE = 1000
#: Size of the records that a task passes on together.
BYTES_AT_ONCE = 8_000_000
ARC_FIELDS = {
    b"1": ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    b"2": ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename", "Archive-length"],
}
INDEX = {"path": pa.string(), "record_id": pa.string(), "uri": pa.string(), "date": pa.string(), "content_type": pa.string(), "payload_digest": pa.string(), "payload_bytes": pa.int64(), "truncated": pa.bool_(), "skipped_bytes": pa.int64()}
TYPES = {pa.string(): "string", pa.int64(): "long", pa.bool_(): "boolean", pa.binary(): "binary"}


def plain_content(content: bytes) -> bytes:
    """The content of a file, decompressed if it is gzipped; each of its records may be a gzip member of its own."""
    if not content.startswith(b"\x1f\x8b"):
        return content
    out = []
    while content.startswith(b"\x1f\x8b"):
        member = zlib.decompressobj(wbits=31)
        try:
            out.append(member.decompress(content))
        except zlib.error:
            break
        content = member.unused_data.lstrip(b"\0")
    return b"".join(out)


def _header(line: bytes, fields: list[str]) -> dict[str, str] | None:
    """Fields of a record's header line; the URL takes the spaces that are left over."""
    values = line.rsplit(b" ", len(fields) - 1)
    date = fields.index("Archive-date")
    if len(values) != len(fields) or not values[-1].isdigit() or not re.fullmatch(rb"[0-9]{4,17}", values[date]) or b":" not in values[0]:
        return None
    return dict(zip(fields, (v.decode("utf-8", "replace") for v in values), strict=True))


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes, bool, int]]:
    """Header fields, content, whether it is cut short, and bytes skipped before it, for each record after the version block."""
    fields, at, skipped = ARC_FIELDS[b"1"], 0, 0
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        line, start, at = content[at:end].strip(), at, end + 1
        if not line:
            continue
        version_block = line.startswith(b"filedesc://")
        if version_block:
            fields = ARC_FIELDS.get(content[at : at + 1], fields)
        head = _header(line, ARC_FIELDS[b"1"] if version_block else fields)
        if head is None:
            skipped += end - start + 1
            continue
        stop = at + int(head["Archive-length"])
        if not version_block:
            yield head, content[at:stop], stop > len(content), skipped
            skipped = 0
        at = stop


def payload_of(block: bytes) -> bytes:
    return block.partition(b"\r\n\r\n")[2] if block.startswith(b"HTTP/") else block


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    kinds = [*INDEX.values(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=False)], names=names)


def _converter(with_block: bool):
    names = [*INDEX, "block"][: len(INDEX) + with_block]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                rows, size, path = [], 0, path.as_py()
                for number, (head, block, truncated, skipped) in enumerate(arc_records(plain_content(content.as_py() or b""))):
                    payload = payload_of(block)
                    digest = hashlib.sha1(payload).hexdigest()
                    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{path} {number} {head['URL']} {digest}")
                    d = head["Archive-date"].ljust(14, "0")
                    date = f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"
                    kind = "application/http;msgtype=response" if block.startswith(b"HTTP/") else head["Content-type"]
                    rows.append((path, f"<urn:uuid:{name}>", head["URL"], date, kind, digest, len(payload), truncated, skipped, block)[: len(names)])
                    size += len(block) * with_block + 500
                    if size >= BYTES_AT_ONCE:
                        yield _batch(rows, names)
                        rows, size = [], 0
                yield _batch(rows, names)

    return convert


def convert_archives(files: DataFrame, with_block: bool = True) -> DataFrame:
    """Records of ARC files (columns ``path`` and ``content``, as Spark's binaryFile source has them)."""
    schema = ", ".join(f"{name} {TYPES[kind]}" for name, kind in INDEX.items())
    return files.select("path", "content").mapInArrow(_converter(with_block), schema + ", block binary" * with_block)


def write_warc(files: DataFrame, min_bytes: int = 1000) -> str:
    """Write the records of ARC files as gzipped WARC files to a new folder, and return it."""
    index = convert_archives(files, with_block=False).select("path", "record_id", "uri", "date", "payload_digest", "payload_bytes")
    # Read twice below; the archives are parsed for it once.
    index = stored(index.where(F.col("payload_bytes") >= min_bytes), "archive-index")
    newest = index.groupBy("payload_digest").agg(F.max(F.struct("path", "record_id", "uri", "date")).alias("newest"), F.count(F.lit(1)).alias("_n"))
    revisits = index.join(newest.where("_n > 1"), "payload_digest").where("record_id != newest.record_id").select("record_id", "newest")
    records = convert_archives(files).join(revisits, "record_id", "left")

    again = F.col("newest").isNotNull()
    # A revisit keeps the HTTP header of its own response, without the payload.
    kept = F.length("block") - F.when(again, F.col("payload_bytes")).otherwise(0)

    def line(name: str, value) -> Column:
        value = F.lit(value) if isinstance(value, str) else value
        return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))

    header = F.concat(
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("uri")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        line("WARC-Refers-To", F.col("newest.record_id")),
        line("WARC-Refers-To-Target-URI", F.col("newest.uri")),
        line("WARC-Refers-To-Date", F.col("newest.date")),
        line("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("WARC-Truncated", F.when(F.col("truncated"), "length")),
        line("ARC-Filename", F.col("path")),
        line("Content-Type", F.col("content_type")),
        line("Content-Length", kept.cast("string")),
        F.lit(END),
    )
    folder = new_work_dir(files.sparkSession, "warc")
    # The text writer copies bytes as they are, and every record ends with two line breaks.
    text = F.concat(header.cast("binary"), F.substring("block", F.lit(1), kept.cast("int"))).cast("string")
    writer = records.select(text.alias("value")).write.option("lineSep", END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)
    return folder


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an uncompressed WARC file."""
    at = 0
    while (end := content.find(b"\r\n\r\n", at)) >= 0:
        head = dict(re.findall(r"([\w-]+): (.*)", content[at:end].decode("utf-8", "replace").replace("\r", "")))
        stop = end + 4 + int(head["Content-Length"])
        yield head, content[end + 4 : stop]
        at = stop + 4


WARC = {"archive_name": "ARC-Filename", "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "uri": "WARC-Target-URI", "date": "WARC-Date", "refers_to_id": "WARC-Refers-To", "declared_digest": "WARC-Payload-Digest"}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            rows = []
            for head, block in warc_records(plain_content(content.as_py())):
                payload = payload_of(block)
                rows.append((*(head.get(name) for name in WARC.values()), hashlib.sha1(payload).hexdigest(), len(payload)))
            columns = list(zip(*rows, strict=True)) or [()] * (len(WARC) + 2)
            kinds = [pa.string()] * (len(WARC) + 1) + [pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[*WARC, "payload_digest", "payload_bytes"])


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: its header fields, and digest and size of its payload (a revisit's: of the one it refers to)."""
    files = spark.read.format("binaryFile").load(folder).select("content")
    found = files.mapInArrow(_read, ", ".join(f"{c} string" for c in [*WARC, "payload_digest"]) + ", payload_bytes long")
    full = found.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_id"), F.col("archive_name").alias("refers_to"), F.col("payload_digest").alias("_digest"), F.col("payload_bytes").alias("_bytes")
    )
    return found.join(full, "refers_to_id", "left").select(
        *(c for c in WARC),
        "refers_to",
        F.coalesce("_digest", "payload_digest").alias("payload_digest"),
        F.coalesce("_bytes", "payload_bytes").alias("payload_bytes"),
    )
