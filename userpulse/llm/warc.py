"""Web archives in ZIP packages: WARC records written by every task, and read in place.

A package holds its members uncompressed: ``archive/data.warc.gz``, in which each record is
compressed by itself, and ``indexes/index.cdxj``, which says where each record lies. The reader
finds both through the ZIP directory and reads byte ranges; nothing is unpacked.
"""

from __future__ import annotations

import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from userpulse.llm.common import pages
from userpulse.session import saved, ship_package, work_dir

# Payloads below this size are stored each time: a reference would hardly be shorter.
MIN_SHARED_BYTES = 100
# A task starts another package beyond this size.
PACKAGE_BYTES = 256_000_000
# Neighbouring records are fetched in ranges of about this size.
RANGE_BYTES = 8_000_000
_RECORD = "urn:record:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = "record_id string, url string, record_type string, refers_to string, " \
    "payload_bytes long, payload_digest string, payload binary"


def with_revisits(df: DataFrame, key: str, payload: str) -> DataFrame:
    """``df`` with ``digest`` and ``refers_to``: the smallest key with an equal payload of at
    least ``MIN_SHARED_BYTES``, or null for that one and for all smaller payloads."""
    df = df.withColumn("digest", F.sha2(payload, 256))
    short = df.where(F.octet_length(payload) >= MIN_SHARED_BYTES).select(key, "digest")
    first = short.groupBy("digest").agg(F.min(key).alias("refers_to"), F.count("*").alias("_n"))
    again = short.join(first.where("_n > 1"), "digest").where(F.col(key) != F.col("refers_to"))
    return df.join(again.select(key, "refers_to"), key, "left")


def _record(key, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP header of the full payload, but not the payload."""
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n" \
        f"Content-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = header if revisit else header + payload
    fields = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{_RECORD}{key}>", f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {json.dumps(url)[1:-1]}"] if url is not None else []),
        f"WARC-Payload-Digest: sha256:{digest}",
        *([f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <{_RECORD}{refers_to}>"] if revisit else []),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write_package(path: str, rows: Iterator[tuple], date: str) -> int:
    """Write records until the package is full or ``rows`` ends; returns how many."""
    store, place = fs.FileSystem.from_uri(path)
    index, offset = [], 0
    with store.open_output_stream(place) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open("archive/data.warc.gz", "w", force_zip64=True) as member:
            for key, url, payload, digest, refers_to in rows:
                packer = zlib.compressobj(6, wbits=31)
                data = packer.compress(_record(key, url, payload, digest, refers_to, date))
                data += packer.flush()
                member.write(data)
                index.append((str(key), offset, len(data)))
                offset += len(data)
                if offset >= PACKAGE_BYTES:
                    break
        with package.open("indexes/index.cdxj", "w", force_zip64=True) as member:
            for key, start, length in index:
                entry = {"offset": start, "length": length, "filename": "data.warc.gz"}
                member.write(f"{key} {json.dumps(entry)}\n".encode())
    return len(index)


def write_packages(df: DataFrame, folder: str, key: str, url: str, payload: str,
                   date: str | None = None) -> DataFrame:
    """Write a record per row of ``df`` (prepared by :func:`with_revisits`) below ``folder``.

    Returns the list of packages as a stored table (path, n_records). A task that is run again
    writes packages under new names, and only those of finished tasks are listed, so every record
    counts once. A null payload is empty.
    """
    spark = df.sparkSession
    ship_package(spark)
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    filesystem, place = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(place, recursive=True)

    def write(batches):
        rows = (row for batch in batches for row in zip(
            batch[0].to_pylist(), batch[1].to_pylist(), (x.as_py() or b"" for x in batch[2]),
            batch[3].to_pylist(), batch[4].to_pylist(), strict=True))
        for row in rows:
            path = f"{folder}/{uuid.uuid4().hex}.wacz"
            count = _write_package(path, _with_first(row, rows), date)
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [count]})

    data = df.select(key, F.col(url).cast("string"), F.col(payload).cast("binary"), "digest", "refers_to")
    return saved(data.mapInArrow(write, "path string, n_records long"), "packages")


def _with_first(first: tuple, rest: Iterator[tuple]) -> Iterator[tuple]:
    yield first
    yield from rest


def zip_members(file, size: int) -> dict[str, tuple[int, int]]:
    """(offset, length) of the data of each stored member of a ZIP file, ZIP64 included.

    Raises ValueError where there is no directory. Compressed members are left out: their bytes
    can't be read by range.
    """
    def read(offset: int, length: int) -> bytes:
        file.seek(offset)
        return file.read(length)

    # The end record is 22 bytes and a comment of up to 65,535.
    tail_start = max(0, size - 65_557)
    tail = read(tail_start, size - tail_start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory")
    entries, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end + tail_start >= 20:
        locator = read(tail_start + end - 20, 20)
        if locator[:4] == b"PK\x06\x07":
            record = read(struct.unpack_from("<Q", locator, 8)[0], 56)
            entries, length, start = struct.unpack_from("<QQQ", record, 32)
    directory, members, at = read(start, length), {}, 0
    for _ in range(entries):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + n_name].decode("utf-8", "replace")
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        # Values that don't fit 32 bits stand in the ZIP64 field, in this order.
        while len(extra) >= 4:
            kind, size_ = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{size_ // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + size_ :]
        if method == 0:
            local_name, local_extra = struct.unpack("<HH", read(header + 26, 4))
            members[name] = header + 30 + local_name + local_extra, packed
        at += 46 + n_name + n_extra + n_comment
    return members


def parse_record(data: bytes) -> tuple:
    """A row of ``RECORDS`` from the bytes of one record. The digest of a response is computed
    from its payload; a revisit has that of the payload it refers to."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    http_fields = dict(line.split(": ", 1) for line in http.decode("latin-1").split("\r\n")[1:])
    url = fields.get("WARC-Target-URI")
    revisit = fields["WARC-Type"] == "revisit"
    return (
        fields["WARC-Record-ID"][1:-1].removeprefix(_RECORD),
        None if url is None else json.loads(f'"{url}"'),
        fields["WARC-Type"],
        fields["WARC-Refers-To"][1:-1].removeprefix(_RECORD) if revisit else None,
        int(http_fields["Content-Length"]) if revisit else len(payload),
        fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit
        else hashlib.sha256(payload).hexdigest(),
        None if revisit else payload,
    )


def _ranges(index: bytes) -> Iterator[list[tuple[int, int]]]:
    """The index's (offset, length) pairs, grouped into ranges to fetch at once."""
    group: list[tuple[int, int]] = []
    for line in index.splitlines():
        entry = json.loads(line.split(b" ", 1)[1])
        at, length = entry["offset"], entry["length"]
        if group and (at + length - group[0][0] > RANGE_BYTES or at != sum(group[-1])):
            yield group
            group = []
        group.append((at, length))
    if group:
        yield group


def read_packages(packages: DataFrame) -> DataFrame:
    """Every record of the packages named in ``path``, as rows of ``RECORDS``; a revisit's payload
    is null. Records are read by range through the packages' own indexes."""
    ship_package(packages.sparkSession)
    columns = [part.split(" ")[0] for part in RECORDS.split(", ")]
    types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]

    def read(batches):
        for path in (x for batch in batches for x in batch.column(0).to_pylist()):
            store, place = fs.FileSystem.from_uri(path)
            with store.open_input_file(place) as file:
                members = zip_members(file, file.size())
                for name in [x for x in members if x.startswith("indexes/")]:
                    file.seek(members[name][0])
                    base = members["archive/data.warc.gz"][0]
                    for group in _ranges(file.read(members[name][1])):
                        file.seek(base + group[0][0])
                        data = memoryview(file.read(sum(group[-1]) - group[0][0]))
                        rows = [parse_record(zlib.decompress(
                            data[at - group[0][0] : at - group[0][0] + length], wbits=31))
                            for at, length in group]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)],
                            names=columns)

    n_packages = max(1, packages.count())
    return packages.select("path").repartition(n_packages).mapInArrow(read, RECORDS)


def _utf8(text: Column) -> Column:
    return F.encode(F.coalesce(text, F.lit("")), "UTF-8")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, equal ones once, and read the archives back."""
    source = pages(spark, tables_dir).select("page_id", "url", _utf8(F.col("html")).alias("payload"))
    folder = f"{work_dir(spark)}/llm/warc-{uuid.uuid4().hex}"
    packages = write_packages(
        with_revisits(source, "page_id", "payload"), folder, "page_id", "url", "payload")
    return read_packages(packages).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.col("refers_to").cast("long").alias("refers_to"))
