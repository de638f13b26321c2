"""Writing web pages as WARC archives, and a reader that survives damage.

Pages are written as gzip members, one record each; a page whose payload another
page already has becomes a revisit of it. Files are written by the tasks to a
folder that all machines share, under names of their own; a list of the files
whose task ended well comes back, so a repeated task leaves no double records.

The reader checks every record (member, version line, length, digest). Where a
check fails, it looks for the next gzip member or version line that starts a
valid record, goes on from there, and reports the bytes in between as a gap.
Members that hold several records, such as an archive packed as one stream, are
searched in the same way once unpacked. Of a damaged member, the records before
the damage are kept if their digest proves them whole.

Defined results for odd input: a null payload is written as the empty one, a
null URL as an empty target; equal payloads refer to the smallest id, and a page
repeated with its id is a response again; an empty table gives no records;
other columns are not written.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.session import materialize, new_work_dir, ship_package

VERSION = b"WARC/1.1"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_START = b"\x1f\x8b\x08"
# Compressed size at which a task starts its next file.
FILE_BYTES = 32 << 20
READ_BYTES = 1 << 20
# Bytes unpacked at once; what a damaged member holds is lost from the step with the damage on.
UNPACK_BYTES = 1 << 14

RECORD_TYPE = (
    "path string, position long, size long, problem string, record_type string, record_id string, uri string, "
    "refers_to string, payload_digest string, payload_bytes long, inner_position long, payload binary"
)


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as WARC headers hold it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member. Revisits keep the HTTP head, not the payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = head.encode() + (payload if refers_to is None else b"")
    target = re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or "")
    lines = [
        VERSION.decode(),
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        f"WARC-Block-Digest: sha1:{digest(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    record = "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def _open(path: str, mode: str):
    """A file in any store that pyarrow knows by its address."""
    from pyarrow import fs

    store, name = fs.FileSystem.from_uri(path)
    # Members are compressed already; by its name the file would be compressed again.
    return store.open_input_file(name) if mode == "r" else store.open_output_stream(name, compression=None)


def write_archives(pages: DataFrame, folder: str, date: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write (page_id, url, html) to archives; returns (path, records, size) of each.

    Only digests are compared to find equal payloads. Payloads shorter than
    ``min_revisit_bytes`` are always written in full.
    """
    spark = pages.sparkSession
    ship_package(spark)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("_digest", F.sha1("payload"))
    firsts = pages.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("_digest")
    firsts = firsts.agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    marked = pages.join(materialize(spark, firsts, "equal-payloads"), "_digest", "left")
    refers_to = F.when(F.col("first_id") != F.col("page_id"), F.col("first_id"))
    # A folder must exist before tasks write to it.
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop_path)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done, file, path, records, size = [], None, "", 0, 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if file is None:
                    path, records, size = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    file = _open(path, "w")
                refers_to = None if pd.isna(row.refers_to) else int(row.refers_to)
                member = encode_record(row.page_id, row.url, bytes(row.payload), refers_to, date)
                file.write(member)
                records, size = records + 1, size + len(member)
                if size >= FILE_BYTES:
                    file.close()
                    done.append((path, records, size))
                    file = None
        if file is not None:
            file.close()
            done.append((path, records, size))
        yield pd.DataFrame(done, columns=["path", "records", "size"])

    rows = marked.select("page_id", "url", "payload", refers_to.alias("refers_to"))
    # Ids as text would lose nothing, but numbers with gaps turn into floats.
    rows = rows.withColumn("refers_to", F.col("refers_to").cast("string"))
    return materialize(spark, rows.mapInPandas(write, "path string, records long, size long"), "archive-list")


def _member(file, position: int) -> tuple[bytes, int, str | None]:
    """Content of the gzip member at a position, where it ends, and its damage if any."""
    file.seek(position)
    unpacker, parts, end = zlib.decompressobj(31), [], position
    while data := file.read(READ_BYTES):
        for start in range(0, len(data), UNPACK_BYTES):
            step = data[start : start + UNPACK_BYTES]
            end += len(step)
            try:
                parts.append(unpacker.decompress(step))
            except zlib.error as error:
                return b"".join(parts), end, str(error)
            if unpacker.eof:
                return b"".join(parts), end - len(unpacker.unused_data), None
    return b"".join(parts), end, "the file ends within a member"


def _record(file, position: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, block and end of the plain record at a position."""
    file.seek(position)
    head = b""
    while b"\r\n\r\n" not in head:
        data = file.read(READ_BYTES if head else 4096)
        if not data or not (head + data).startswith(b"WARC/1."):
            raise ValueError("no version line and headers")
        head += data
    head = head[: head.index(b"\r\n\r\n")]
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")[1:]
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = int(headers.get("content-length", "none"))
    file.seek(position + len(head) + 4)
    block = file.read(length + 4)
    if length < 0 or len(block) != length + 4 or block[length:] != b"\r\n\r\n":
        raise ValueError("the length does not fit")
    block = block[:length]
    kind, _, expected = headers.get("warc-block-digest", "").partition(":")
    if kind == "sha1" and expected != digest(block):
        raise ValueError("the digest does not fit")
    return headers, block, position + len(head) + 4 + length + 4


def _whole_record(content: bytes) -> tuple[dict[str, str], bytes] | None:
    """Headers and block of the record that fills the content; None if there is no such record."""
    try:
        headers, block, end = _record(io.BytesIO(content), 0)
    except ValueError:
        return None
    return (headers, block) if end == len(content) else None


def _next_start(file, position: int) -> int | None:
    """Next position from ``position`` on where a member or a version line may start."""
    file.seek(position)
    before, at = b"", position
    while data := file.read(READ_BYTES):
        window = before + data
        found = re.search(rb"\x1f\x8b\x08|WARC/1\.", window)
        if found:
            return at - len(before) + found.start()
        before, at = window[-6:], at + len(data)
    return None


Found = tuple[int, int, str | None, dict[str, str], bytes, int | None]


def _inside(content: bytes, position: int, damaged: bool) -> Iterator[Found]:
    """What an unpacked member holds; of a damaged one, only records proved by their digest."""
    for inner, size, problem, headers, block, _ in salvage(io.BytesIO(content)):
        if not damaged or not problem and headers.get("warc-block-digest", "").startswith("sha1:"):
            yield position, size, problem, headers, block, inner


def salvage(file) -> Iterator[Found]:
    """(position, size, problem, headers, block, inner position) of all records and gaps, in order.

    The inner position is None but for records and gaps within a member that holds
    more than one record or is damaged. They have the position of the member, and
    their inner position and size count its unpacked bytes.
    """
    position = good_until = 0
    problem = None
    while True:
        file.seek(position)
        start = file.read(3)
        if not start:
            break
        try:
            if start == GZIP_START:
                content, end, damage = _member(file, position)
                whole = None if damage else _whole_record(content)
                if whole is None:
                    if any(not found[2] for found in _inside(content, position, bool(damage))):
                        if good_until < position:
                            yield good_until, position - good_until, problem or "no record", {}, b"", None
                        yield from _inside(content, position, bool(damage))
                        good_until, problem = position, None
                        if not damage:
                            position = good_until = end
                            continue
                    raise ValueError(damage or "no record in a member")
                headers, block = whole
            else:
                headers, block, end = _record(file, position)
        except ValueError as error:
            problem = problem or str(error)
            position = _next_start(file, position + 1)
            if position is None:
                break
            continue
        if good_until < position:
            yield good_until, position - good_until, problem or "no record", {}, b"", None
        yield position, end - position, None, headers, block, None
        position = good_until = end
        problem = None
    file.seek(0, 2)
    if good_until < file.tell():
        yield good_until, file.tell() - good_until, problem or "no record", {}, b"", None


def _described(path: str, found) -> tuple:
    """A row of :data:`RECORD_TYPE` for a record or gap."""
    position, size, problem, headers, block, inner = found
    if problem:
        return path, position, size, problem, None, None, None, None, None, None, inner, None
    head, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    kind, length = headers.get("warc-type"), len(payload)
    if kind == "revisit":
        # The payload is elsewhere; the HTTP head still tells its length.
        told = re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)
        length, payload = int(told[1]) if told else None, None
    expected = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    ids = headers.get("warc-record-id"), headers.get("warc-target-uri"), headers.get("warc-refers-to")
    return path, position, size, None, kind, *ids, digest(payload) if payload is not None else expected, length, inner, payload


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the files named in ``path``, and the gaps between them.

    A gap has a ``problem`` and no record type. Without ``payloads``, these are
    checked but not returned.
    """
    spark = files.sparkSession
    ship_package(spark)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in RECORD_TYPE.split(", ")]
        for batch in batches:
            for path in batch["path"]:
                with _open(path, "r") as file:
                    rows, size = [], 0
                    for found in salvage(file):
                        row = _described(path, found)
                        rows.append(row if payloads else (*row[:-1], None))
                        size += len(row[-1] or b"") if payloads else 0
                        if len(rows) >= 1000 or size > READ_BYTES * 8:
                            yield _frame(rows, names)
                            rows, size = [], 0
                    yield _frame(rows, names)

    # Files are listed in few rows; every task should get its share.
    spread = files.select("path").repartition(max(1, files.count()), "path")
    return spread.mapInPandas(read, RECORD_TYPE)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=names, dtype=object)
    return frame.astype({"position": "Int64", "size": "Int64", "payload_bytes": "Int64", "inner_position": "Int64"})


def archive_folder(spark) -> str:
    """A new folder for archives in the shared work folder."""
    return new_work_dir(spark, "archives")
