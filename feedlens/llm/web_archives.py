"""Write pages to WARC archives and read archives back, damaged ones included.

Each record is a gzip member of its own. The reader checks every member (gzip checksum, record
framing, payload digest). Where a check fails it searches for the next gzip member or WARC version
line that begins a valid record, goes on from there, and reports the bytes between as a
quarantined gap, so one damaged record costs no other.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.tables import read_table, with_place
from feedlens.session import work_dir
from feedlens.sources.stages import materialize

ROLL_BYTES = 64_000_000   # an archive that has reached this size is closed
CHUNK = 1 << 16
START = re.compile(rb"\x1f\x8b\x08|WARC/\d")
HEAD_END = b"\r\n\r\n"
LONGEST_HEAD = 1 << 20


class DamagedRecord(Exception):
    """What is wrong with the record at some offset."""


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: str, url: str, payload: bytes, refers_to: str | None) -> bytes:
    """A response record, or a revisit record that names the page with the same payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = [("WARC-Type", "response" if refers_to is None else "revisit"),
            ("WARC-Record-ID", f"<urn:page:{page_id}>"), ("WARC-Date", "1970-01-01T00:00:00Z"),
            ("WARC-Target-URI", re.sub(r"\s", "%20", url)), ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
            ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if refers_to is not None:
        head += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                 ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    return "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in head), "", ""]).encode() + block + HEAD_END


def open_filesystem(path: str):
    """File system and path in it for a local path or a URI."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for each page to archives in ``folder``; returns (path, records).

    ``pages`` has page_id, url and html. Of pages with equal html of at least
    ``min_revisit_bytes``, the one with the smallest page_id (null ids last, then the first row) is a
    response and the others revisit it. Null html is an empty payload. Only the returned
    archives count: a task that was repeated may leave another copy.
    """
    rows = with_place(pages.select("page_id", "url", "html"), "row").select("row", F.col("page_id").cast("string").alias("name"),
                        "page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("content", F.sha2("html", 256))
    repeated = (rows.filter(F.octet_length("html") >= min_revisit_bytes).groupBy("content")
                .agg(F.count("*").alias("n"), F.min(F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "row",
                                                             "name")).alias("first"))
                .filter("n > 1").select("content", F.col("first.row").alias("first_row"),
                                        F.coalesce("first.name", F.lit("")).alias("first_name")))
    marked = rows.join(repeated, "content", "left").select(
        F.coalesce("name", F.lit("")).alias("name"), "url", "html",
        F.when(F.col("row") != F.col("first_row"), F.col("first_name")).alias("refers_to"))

    def write(batches):
        system, place = open_filesystem(folder)
        system.create_dir(place, recursive=True)
        out, name, count, written = None, "", 0, []
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch[c] for c in ("name", "url", "html", "refers_to"))):
                if out is None:
                    name, count = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{place}/{name}", compression=None)
                packer = zlib.compressobj(3, zlib.DEFLATED, 31)
                out.write(packer.compress(record(page_id, url, html.encode(), refers_to)) + packer.flush())
                count += 1
                if out.tell() >= ROLL_BYTES:
                    out.close()
                    written.append((f"{folder}/{name}", count))
                    out = None
        if out is not None:
            out.close()
            written.append((f"{folder}/{name}", count))
        yield pd.DataFrame(written, columns=["path", "records"])

    return materialize(marked.mapInPandas(write, "path string, records long"), "archive-list")


class Archive:
    """Random access to the records of an archive file."""

    def __init__(self, file):
        self.file, self.size = file, file.size()

    def read(self, offset: int, size: int) -> bytes:
        self.file.seek(offset)
        return self.file.read(size)

    def record_at(self, offset: int) -> tuple[dict[str, str], bytes, int]:
        """Headers, block and end of the record at ``offset``, with all checks."""
        if self.read(offset, 2) == b"\x1f\x8b":
            unpack, parts, end = zlib.decompressobj(31), [], offset
            while not unpack.eof:
                chunk = self.read(end, CHUNK)
                if not chunk:
                    raise DamagedRecord("the archive ends inside a member")
                try:
                    parts.append(unpack.decompress(chunk))
                except zlib.error as error:
                    raise DamagedRecord(f"gzip: {error}") from None
                end += len(chunk)
                if len(parts) == 1 and not parts[0].startswith(b"WARC/"[:len(parts[0])]):
                    raise DamagedRecord("no version line")
            headers, block, rest = self._parse(b"".join(parts))
            end -= len(unpack.unused_data)
        else:
            head = b""
            while HEAD_END not in head and len(head) < LONGEST_HEAD and offset + len(head) < self.size:
                head += self.read(offset + len(head), CHUNK)
                if not head.startswith(b"WARC/"):
                    raise DamagedRecord("no version line")
            length = re.search(rb"(?i)\r\nContent-Length: *(\d+)", head.partition(HEAD_END)[0])
            end = offset + head.find(HEAD_END) + 8 + int(length[1]) if length else self.size + 1
            if end > self.size:
                raise DamagedRecord("the archive ends inside a record")
            headers, block, rest = self._parse(self.read(offset, end - offset))
        if rest != HEAD_END:
            raise DamagedRecord("the block has another length than stated")
        stated = headers.get("warc-payload-digest", "").removeprefix("sha1:")
        if stated and headers.get("warc-type") == "response" and digest(payload_of(headers, block)) != stated:
            raise DamagedRecord("payload digest")
        return headers, block, end

    @staticmethod
    def _parse(data: bytes) -> tuple[dict[str, str], bytes, bytes]:
        head, found, rest = data.partition(HEAD_END)
        if not found or not head.startswith(b"WARC/"):
            raise DamagedRecord("no record header")
        lines = head.decode("utf-8", "replace").split("\r\n")[1:]
        headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        if not headers.get("content-length", "").isdecimal():
            raise DamagedRecord("no content length")
        if "warc-record-id" not in headers or "warc-type" not in headers:
            raise DamagedRecord("no record id or type")
        length = int(headers["content-length"])
        return headers, rest[:length], rest[length:]

    def next_start(self, offset: int) -> int:
        """The next place from ``offset`` on that looks like the start of a record, or the end."""
        while offset < self.size:
            chunk = self.read(offset, CHUNK)
            found = START.search(chunk)
            if found:
                return offset + found.start()
            offset = max(offset + len(chunk) - 5, offset + 1)  # a start may lie across the chunk's end
        return self.size

    def records(self) -> Iterator[tuple[int, int, dict | None, bytes | str]]:
        """(start, end, headers, block) of every valid record; (start, end, None, reason) of every gap."""
        offset = 0
        while offset < self.size:
            try:
                headers, block, end = self.record_at(offset)
                yield offset, end, headers, block
                offset = end
            except DamagedRecord as error:
                start, offset = offset, self.next_start(offset + 1)
                while offset < self.size:
                    try:
                        self.record_at(offset)
                        break
                    except DamagedRecord:
                        offset = self.next_start(offset + 1)
                yield start, offset, None, str(error)


def payload_of(headers: dict[str, str], block: bytes) -> bytes:
    """The block without its HTTP header, if it has one."""
    return block.partition(HEAD_END)[2] if "application/http" in headers.get("content-type", "") else block


def read_archives(archives: DataFrame) -> DataFrame:
    """All records and gaps of the archives whose ``path`` is given, one archive in a task.

    Returns path, start, end, problem (null for records, the failed check for gaps),
    record_id, record_type, target_uri, refers_to, payload, payload_bytes and
    payload_digest. A revisit has an empty payload, and the size and digest of the full one.
    """
    def read(batches):
        for batch in batches:
            for path in batch["path"]:
                system, place = open_filesystem(path)
                with system.open_input_file(place) as file:
                    rows, held = [], 0
                    for start, end, headers, block in Archive(file).records():
                        if headers is None:
                            rows.append((path, start, end, block, *[None] * 7))
                        else:
                            payload, kind = payload_of(headers, block), headers.get("warc-type")
                            stated = re.search(rb"(?i)\r\nContent-Length: *(\d+)", block) if kind == "revisit" else None
                            own = headers.get("warc-payload-digest", "").removeprefix("sha1:")
                            rows.append((path, start, end, None, headers.get("warc-record-id"), kind,
                                         headers.get("warc-target-uri"), headers.get("warc-refers-to"), payload,
                                         int(stated[1]) if stated else len(payload), own or digest(payload)))
                            held += len(payload)
                        if held > 16_000_000:
                            yield pd.DataFrame(rows, columns=names)
                            rows, held = [], 0
                    yield pd.DataFrame(rows, columns=names)

    schema = ("path string, start long, end long, problem string, record_id string, record_type string, "
              "target_uri string, refers_to string, payload binary, payload_bytes long, payload_digest string")
    names = [column.split()[0] for column in schema.split(", ")]
    count = max(1, archives.count())
    numbered = archives.select("path").repartition(min(count, 10_000))
    return numbered.mapInPandas(read, schema)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives in the shared folder and read them back.

    Returns page_id, payload_bytes, payload_digest, record_type (response or revisit) and refers_to.
    """
    archives = write_archives(read_table(spark, folder, "pages"), work_dir(spark, "archives"))
    page = lambda name: F.expr(f"try_cast(regexp_extract({name}, '<urn:page:(.*)>', 1) as bigint)").alias(name)
    return (read_archives(archives).filter("problem is null")
            .select(page("record_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to"))
            .withColumnRenamed("record_id", "page_id"))
