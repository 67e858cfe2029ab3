"""Zstandard-compressed web archives: one frame for each record, a shared dictionary in front.

An archive starts with a skippable frame that holds the dictionary; every record follows as a
frame of its own. Spark's text writer and binary reader move the bytes, so archives can lie in any
store that Spark reaches. Between records stands an empty skippable frame, which all Zstandard
readers pass over.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from cradle.llm.staging import small_batches

DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
GAP = "P*M\x18\x00\x00\x00\x00"
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "file string, position long, record_id string, record_type string, target_uri string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary, problem string"
)


def link_copies(records: DataFrame, record_id: str, payload: str, least_bytes: int = 100) -> DataFrame:
    """Add ``payload_digest`` and, for later copies of a payload, ``refers_to``.

    Columns of these names are replaced. Of the records with equal payloads of at least ``least_bytes``, the one with the smallest id
    stands for all. A null payload counts as empty. Records without an id never refer to others.
    Only ids and digests are shuffled to find the copies; payloads join on the unique id, so a
    payload that a third of all records share loads no single task.
    """
    known = records.select(
        F.col(record_id).alias("_id"),
        F.sha2(F.coalesce(F.col(payload), F.lit(b"")), 256).alias("_digest"),
        F.octet_length(F.coalesce(F.col(payload), F.lit(b""))).alias("_bytes"),
    ).filter((F.col("_bytes") >= least_bytes) & F.col("_id").isNotNull()).drop("_bytes")
    first = (known.groupBy("_digest").agg(F.min("_id").alias("refers_to"), F.max("_id").alias("_last"))
             .filter(F.col("refers_to") != F.col("_last")).drop("_last"))
    later = (known.join(first, "_digest").filter(F.col("_id") != F.col("refers_to")).distinct()
             .withColumnRenamed("_digest", "payload_digest"))
    marked = records.drop("refers_to", "_id").withColumn("payload_digest", F.sha2(F.coalesce(F.col(payload), F.lit(b"")), 256))
    return (marked.join(later, (marked[record_id] == later["_id"])
                        & (marked["payload_digest"] == later["payload_digest"]), "left")
            .drop(later["payload_digest"]).drop("_id"))


def train_dictionary(records: DataFrame, payload: str, samples: int = 1000,
                     sample_bytes: int = 8192, size: int = 65536) -> bytes:
    """A compression dictionary from the starts of at most ``samples`` payloads; empty if too few."""
    start = F.substring(F.col(payload), 1, sample_bytes)
    rows = records.filter(F.octet_length(payload) > 0).select(start.alias("part")).limit(samples).collect()
    try:
        return zstandard.train_dictionary(size, [bytes(r.part) for r in rows]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def format_record(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None,
                  date: str) -> bytes:
    """One archive record; a record that refers to another keeps only the response's header."""
    http = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri or f"urn:record:{record_id}")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:record:{record_id}>", f"WARC-Date: {date}", f"WARC-Target-URI: {uri}",
             f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:record:{refers_to}>"]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode() + b"\r\n\r\n"
    return head + block + b"\r\n\r\n"


def write_archives(records: DataFrame, path: str, record_id: str, uri: str, payload: str, date: str,
                   dictionary: bytes = b"", level: int = 3) -> None:
    """Write one archive for each partition of ``link_copies``' result; an empty one writes none."""
    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        press = zstandard.ZstdCompressor(level=level, dict_data=shared, write_checksum=True)
        out = [DICTIONARY_MAGIC + len(dictionary).to_bytes(4, "little") + dictionary] if dictionary else []
        for batch in batches:
            for key, address, body, digest, refers in zip(*(c.to_pylist() for c in batch.columns)):
                out.append(press.compress(format_record(key, address, body or b"", digest, refers, date)))
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["frame"])
                out = []

    small_batches(records.sparkSession)
    rows = records.select(F.col(record_id).cast("string").alias("key"), F.col(uri).alias("uri"),
                          F.col(payload).alias("body"), "payload_digest",
                          F.col("refers_to").cast("string").alias("refers"))
    (rows.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", GAP).option("compression", "none").option("maxRecordsPerFile", 0).text(path))


def split_frames(data: memoryview, step: int = 1 << 16) -> Iterator[tuple[int, bytes | None]]:
    """Position and content of each record's frame, with the leading dictionary applied.

    Content is None where a frame is damaged or cut short; nothing after it can be read.
    """
    at, reader = 0, zstandard.ZstdDecompressor()
    while at < len(data):
        magic = bytes(data[at:at + 4])
        if len(magic) == 4 and magic[1:] == DICTIONARY_MAGIC[1:] and 0x50 <= magic[0] <= 0x5F:
            size = int.from_bytes(data[at + 4:at + 8], "little")
            if at + 8 + size > len(data):
                yield at, None
                return
            if at == 0 and magic == DICTIONARY_MAGIC:
                held = bytes(data[8:8 + size])
                if held[:4] == FRAME_MAGIC:
                    held = zstandard.ZstdDecompressor().decompressobj().decompress(held)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held))
            at += 8 + size
            continue
        start, parts, frame = at, [], reader.decompressobj()
        try:
            while not frame.eof and at < len(data):
                parts.append(frame.decompress(data[at:at + step]))
                at = min(at + step, len(data))
        except zstandard.ZstdError:
            yield start, None
            return
        if not frame.eof:
            yield start, None
            return
        at -= len(frame.unused_data)
        yield start, b"".join(parts)


def parse_record(record: bytes) -> dict:
    """Fields of a record; ``problem`` says what is wrong with its headers, length or digest."""
    head, found, rest = record.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
    name = lambda key: re.sub(r"^<urn:record:(.*)>$", r"\1", fields[key]) if key in fields else None
    out = {"record_id": name("warc-record-id"), "record_type": fields.get("warc-type"),
           "target_uri": fields.get("warc-target-uri"), "refers_to": name("warc-refers-to"),
           "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
           "payload_bytes": None, "payload": None, "problem": None}
    size = fields.get("content-length", "")
    needed = ("warc-record-id", "warc-type", "warc-date")
    if not found or not lines[0].startswith("WARC/1."):
        return out | {"problem": "no record header"}
    if missing := [x for x in needed if x not in fields]:
        return out | {"problem": f"missing {missing[0]}"}
    if not (size.isascii() and size.isdigit()) or len(rest) != int(size) + 4 or rest[-4:] != b"\r\n\r\n":
        return out | {"problem": "length differs from Content-Length"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    length = re.search(rb"(?im)^content-length: *(\d+)\r?$", http)
    if out["record_type"] == "revisit":
        return out | {"payload_bytes": int(length[1]) if length else None}
    out |= {"payload_bytes": len(payload), "payload": payload}
    if length and int(length[1]) != len(payload):
        return out | {"problem": "payload differs from its own length"}
    if out["payload_digest"] != hashlib.sha256(payload).hexdigest():
        return out | {"problem": "payload differs from its digest"}
    return out


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row for each record of all archives below ``path``.

    A damaged frame or record gives a row whose ``problem`` is set; what follows a damaged frame in
    its archive can't be read. Empty files give no row. An archive is held in memory by one task, so
    keep archives to a few hundred MB.
    """
    schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t])
                        for n, t in (x.split() for x in RECORD_SCHEMA.split(", "))])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                rows, held = [], 0
                for at, record in split_frames(memoryview(content.as_buffer())):
                    row = {"problem": "damaged frame"} if record is None else parse_record(record)
                    if not with_payload:
                        row["payload"] = None
                    rows.append({"file": file.as_py(), "position": at} | row)
                    held += len(row.get("payload") or b"") + 500
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    small_batches(spark)
    return (spark.read.format("binaryFile").load(path).select("path", "content")
            .mapInArrow(records, RECORD_SCHEMA))
