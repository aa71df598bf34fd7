"""WARC archives: writing pages, and reading by boundary-chain verification.

The length of a record names the place of the next one. Reading splits archives into ranges; every
range lists what looks like a record and where it says that the next one begins. Pointer jumping from
each file's start then finds the records that the chain really reaches. Record headers inside a payload
are never reached, so no payload can pass off its text as a record.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslake.llm.files import new_task_file, one_per_task, split_location, write_file
from campuslake.session import new_work_folder

FILE_BYTES = 32 << 20
RANGE_BYTES = 8 << 20
ID_SLOTS = 1 << 20
#: Header bytes read at once.
HEADER_BYTES = 8 << 10
RECORD_START = re.compile(rb"WARC/1\.[01]\r\n")
LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)[ \t]*(?=\r\n)", re.IGNORECASE)
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
DATE = "2000-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    """Base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str = DATE) -> bytes:
    """A response with the payload, or a revisit of page ``refers_to`` without it."""
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    block = HTTP_HEADER + (b"" if refers_to is not None else payload)
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record for every page (page_id, url, html) and return the files: path and bytes.

    Of equal payloads of at least ``least_revisit_bytes``, the smallest page_id is stored and the others revisit it.
    A null html is empty, a null url too. Repeated rows are written each; a page_id may come with several payloads.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit("")).cast("binary")
    keys = pages.select("page_id", F.sha1(html).alias("digest"), F.length(html).alias("size")).where(F.col("size") >= least_revisit_bytes)
    stored = keys.groupBy("digest", "size").agg(F.min("page_id").alias("refers_to"))
    revisits = keys.distinct().join(stored, ["digest", "size"]).where("page_id <> refers_to").select("page_id", "digest", "refers_to")
    revisits.write.parquet(f"{folder}/revisits")
    revisits = spark.read.schema(revisits.schema).parquet(f"{folder}/revisits")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[bytes] = []
        size = 0

        def close() -> pa.RecordBatch:
            path = new_task_file(folder, "warc")
            write_file(path, parts)
            return pa.RecordBatch.from_pydict({"path": [path], "bytes": [size]})

        for batch in batches:
            for page_id, url, page, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to")), strict=True):
                payload = (page.as_py() or "").encode()
                parts.append(make_record(page_id.as_py(), url.as_py(), payload, payload_digest(payload), refers_to.as_py()))
                size += len(parts[-1])
                if size >= file_bytes:
                    yield close()
                    parts.clear()
                    size = 0
        if parts:
            yield close()

    # A table of hashed ids, of bounded size, keeps most pages that revisit none out of the shuffle.
    slot = F.pmod(F.xxhash64("page_id"), F.lit(ID_SLOTS)).alias("slot")
    slots = F.broadcast(revisits.select(slot).distinct())
    columns = ["page_id", "url", "html"]
    hashed = pages.select(*columns, slot)
    near = hashed.join(slots, "slot", "left_semi").select(*columns, F.sha1(html).alias("digest"))
    near = near.join(revisits, ["page_id", "digest"], "left").select(*columns, "refers_to")
    rows = hashed.join(slots, "slot", "left_anti").select(*columns, F.lit(None).cast("long").alias("refers_to")).unionByName(near)
    rows.mapInArrow(write, "path string, bytes long").write.parquet(f"{folder}/written")
    return spark.read.schema("path string, bytes long").parquet(f"{folder}/written")


def _header(source, at: int, size: int) -> bytes:
    """The header of the record at ``at`` with its closing blank line, or nothing if it has none."""
    length = HEADER_BYTES
    while True:
        found = source.read_at(min(length, size - at), at)
        end = found.find(b"\r\n\r\n")
        if end >= 0:
            return found[: end + 4]
        if at + length >= size:
            return b""
        length *= 4


def list_candidates(source, begin: int, end: int, size: int) -> list[tuple[int, int]]:
    """(place, place of the next) of everything in a range that looks like a record."""
    data = source.read_at(min(end + 10, size) - begin, begin)
    found = []
    for match in RECORD_START.finditer(data):
        at = begin + match.start()
        header = _header(source, at, size) if at < end else b""
        if length := LENGTH.search(header):
            found.append((at, at + len(header) + int(length[1]) + 4))
    return found


def leave_range(links: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Replace each successor by where the chain leaves the range, by pointer jumping."""
    if not links:
        return []
    place, after = np.array(links, np.int64).T
    while True:
        at = np.minimum(np.searchsorted(place, after), len(place) - 1)
        further = np.where(place[at] == after, after[at], after)
        if (further == after).all():
            return list(zip(place.tolist(), after.tolist(), strict=True))
        after = further


def _ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    begins = F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))
    ranges = files.where("bytes > 0").select("path", "bytes", F.explode(begins).alias("begin"))
    return ranges.select("path", "bytes", "begin", F.least("bytes", F.col("begin") + range_bytes).alias("end"))


def _entries(files: DataFrame, range_bytes: int) -> DataFrame:
    """(path, at): the first record that the chain from the file's start reaches in each range."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = split_location(row["path"])
                with system.open_input_file(path) as source:
                    links = leave_range(list_candidates(source, row["begin"], row["end"], row["bytes"]))
                if links:
                    place, after = zip(*links, strict=True)
                    yield pa.RecordBatch.from_pydict({"path": [row["path"]] * len(links), "at": place, "after": after})

    spark = files.sparkSession
    folder = new_work_folder(spark, "warc-links")
    ranges = one_per_task(_ranges(files, range_bytes))
    ranges.mapInArrow(scan, "path string, at long, after long").write.parquet(f"{folder}/links")
    links = spark.read.schema("path string, at long, after long").parquet(f"{folder}/links")
    starts = files.select("path", F.lit(0).cast("long").alias("at"))
    # Only a place that some chain arrives at can be an entry.
    arrivals = links.select("path", F.col("after").alias("at")).unionByName(starts).distinct()
    jumps = links.join(arrivals, ["path", "at"], "left_semi")
    reached = starts.join(jumps, ["path", "at"], "left_semi")
    longest = files.agg(F.max("bytes")).first()[0] or 0
    for step in range(math.ceil(math.log2(max(2, longest / range_bytes + 1)))):
        jumps.write.parquet(f"{folder}/jumps-{step}")
        jumps = spark.read.schema("path string, at long, after long").parquet(f"{folder}/jumps-{step}")
        ahead = reached.join(jumps, ["path", "at"]).select("path", F.col("after").alias("at"))
        reached = reached.unionByName(ahead.join(links, ["path", "at"], "left_semi")).distinct()
        reached.write.parquet(f"{folder}/reached-{step}")
        reached = spark.read.schema("path string, at long").parquet(f"{folder}/reached-{step}")
        second = jumps.select("path", F.col("at").alias("after"), F.col("after").alias("further"))
        jumps = jumps.join(second, ["path", "after"]).select("path", "at", F.col("further").alias("after"))
    return reached


def _fields(header: bytes) -> dict[str, str]:
    lines = header.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


def read_archives(files: DataFrame, with_payload: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of archives (path, bytes) that the chain from the start of their file reaches.

    Columns: path, at, record_type, record_id, refers_to, target_uri, payload_bytes, payload_digest and
    payload. A file without a record at its start gives none; after a damaged length the rest is not reached.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = split_location(row["path"])
                at, end, records = row["at"], min((row["at"] // range_bytes + 1) * range_bytes, row["bytes"]), []
                with system.open_input_file(path) as source:
                    while at < end:
                        header = _header(source, at, row["bytes"])
                        length = LENGTH.search(header)
                        if not length or not RECORD_START.match(header):
                            break
                        block = source.read_at(int(length[1]), at + len(header))
                        http = block.startswith(b"HTTP/")
                        payload = block.partition(b"\r\n\r\n")[2] if http else block
                        own = _fields(header)
                        revisit = own.get("warc-type") == "revisit"
                        record = {
                            "path": row["path"],
                            "at": at,
                            "record_type": own.get("warc-type"),
                            "record_id": own.get("warc-record-id"),
                            "refers_to": own.get("warc-refers-to"),
                            "target_uri": own.get("warc-target-uri"),
                            "payload_bytes": len(payload),
                            # A revisit names the digest of the payload that it leaves out.
                            "payload_digest": own.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else payload_digest(payload),
                        }
                        records.append(record | ({"payload": payload} if with_payload else {}))
                        at += len(header) + int(length[1]) + 4
                if records:
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)

    schema = "path string, at long, record_type string, record_id string, refers_to string, target_uri string, payload_bytes long, payload_digest string"
    text = pa.string()
    kinds = [text, pa.int64(), text, text, text, text, pa.int64(), text] + [pa.binary()] * with_payload
    names = [part.split()[0] for part in schema.split(", ")] + ["payload"] * with_payload
    arrow_schema = pa.schema(list(zip(names, kinds, strict=True)))
    entries = _entries(files, range_bytes).join(files, "path")
    return one_per_task(entries).mapInArrow(read, schema + ", payload binary" * with_payload)


def page_number(record_id: str) -> Column:
    """The page_id in a record's name."""
    return F.expr(f"try_cast(regexp_extract({record_id}, '<urn:page:(-?[0-9]+)>', 1) as bigint)")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per record: page_id, payload_bytes, payload_digest, record_type, refers_to; a revisit has the payload of its response."""
    rows = records.select("record_type", "payload_bytes", "payload_digest", page_number("record_id").alias("page_id"), page_number("refers_to").alias("refers_to"))
    responses = rows.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").distinct()
    revisits = rows.where("record_type = 'revisit'").drop("payload_bytes").join(responses, ["refers_to", "payload_digest"], "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return rows.where("record_type = 'response'").select(columns).unionByName(revisits.select(columns))
