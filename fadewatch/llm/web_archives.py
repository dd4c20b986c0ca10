"""Web archives: WARC records in ZIP packages, written and read by Spark tasks.

A package holds ``archive/data.warc.gz``, stored, with one gzip member for each record, and
``indexes/index.cdxj`` with the place of each record. Readers parse the package's directory, fetch the
index and then only the byte ranges of records; nothing is unpacked to disk.

Of pages with equal payloads the one with the smallest id is a response record that holds the
payload; the others are revisit records that refer to it. Payloads under ``min_revisit_bytes`` are always
written out.

A task writes each package under a new name and reports it; the list of names is stored before
anything is read, so packages of tasks that were lost or ran twice are never read.

Defined cases: a null payload is empty, a null address is an empty address; rows that share an id and a
payload are all responses; a page without an id is a response that no other refers to.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote, urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadewatch.llm.tables import stored
from fadewatch.llm.zipped import RangedZip
from fadewatch.session import work_path

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES, FETCH_BYTES = 1 << 30, 8 << 20
DATE = "2000-01-01T00:00:00Z"  # used where a page has no date of its own, so that reruns agree
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    url = urlparse(uri)
    return (fs.LocalFileSystem(), url.path) if url.scheme in ("", "file") else fs.FileSystem.from_uri(uri)


def _record(page_id: int | None, url: str, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC/1.1 record."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = HTTP if refers_to is not None else HTTP + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _package(rows: Iterator[tuple], target: str, package_bytes: int) -> int:
    """Write records from rows until the package is full; returns how many."""
    system, path = _file_system(target)
    index, offset = io.StringIO(), 0
    with system.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(DATA, "w", force_zip64=True) as data:
            for count, row in enumerate(rows, 1):
                packed = gzip.compress(_record(*row), 6, mtime=0)
                data.write(packed)
                index.write(f"{count} {json.dumps({'offset': offset, 'length': len(packed)})}\n")
                offset += len(packed)
                if offset >= package_bytes:
                    break
        package.writestr(INDEX, index.getvalue())
    return count


def write_packages(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write a record for each row of pages (page_id, url, html) to folder; returns package and records."""
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", F.sha1(payload).alias("digest")).where(F.octet_length(payload) >= min_revisit_bytes)
    first = stored(keyed.groupBy("digest").agg(F.min("page_id").alias("refers_to")), "first-pages")
    revisits = keyed.join(first, "digest").where("page_id > refers_to").select(F.col("page_id").alias("of_page"), "refers_to", "digest")
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("own"))
    rows = rows.join(revisits.distinct(), (F.col("page_id") == F.col("of_page")) & (F.col("own") == F.col("digest")), "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[tuple]:
            for batch in batches:
                for page_id, url, html, refers_to in zip(*batch.columns, strict=True):
                    yield page_id.as_py(), url.as_py() or "", html.as_py().encode(), refers_to.as_py()

        left = records()
        for row in left:
            name = f"{uuid.uuid4().hex}.wacz"
            ahead = (r for part in ([row], left) for r in part)
            count = _package(ahead, f"{folder}/{name}", package_bytes)
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([count])], ["package", "records"])

    _make_folder(folder)
    return stored(rows.select("page_id", "url", "html", "refers_to").mapInArrow(write, "package string, records long"), "packages")


def _make_folder(folder: str) -> None:
    system, path = _file_system(folder)
    system.create_dir(path, recursive=True)


def _page(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix("urn:page:")
    return int(number) if number else None


def _parse(packed: bytes) -> tuple:
    """Values of RECORD from one gzip member; checks the payload of a response against its digest."""
    head, _, block = gzip.decompress(packed).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[: int(fields["Content-Length"])]
    kind, digest, payload = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
    length = int(fields["WARC-Payload-Length"])
    if kind == "response":
        payload = block.partition(b"\r\n\r\n")[2]
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest or len(payload) != length:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}: its payload does not match its digest")
    refers_to = _page(fields.get("WARC-Refers-To"))
    return _page(fields["WARC-Record-ID"]), length, digest, kind, refers_to, fields["WARC-Target-URI"], payload


def _records(package: str) -> Iterator[list[tuple]]:
    """The records of a package, a few megabytes at a time."""
    system, path = _file_system(package)
    with system.open_input_file(path) as file:
        archive = RangedZip(lambda offset, length: file.read_at(length, offset), file.size())
        places = [json.loads(line.split(" ", 1)[1]) for line in archive.read(INDEX).decode().splitlines()]
        at = 0
        while at < len(places):
            stop, start = at + 1, places[at]["offset"]
            while stop < len(places) and places[stop]["offset"] + places[stop]["length"] - start <= FETCH_BYTES:
                stop += 1
            end = places[stop - 1]["offset"] + places[stop - 1]["length"]
            fetched = archive.read_range(DATA, start, end - start)
            cuts = [(p["offset"] - start, p["offset"] - start + p["length"]) for p in places[at:stop]]
            yield [_parse(fetched[a:b]) for a, b in cuts]
            at = stop


def read_packages(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of all packages, with page_id, payload_bytes, payload_digest, record_type, refers_to and url.

    payloads adds the payload of responses; that of a revisit is null.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
        names = [field.split()[0] for field in RECORD.split(", ")]
        for batch in batches:
            for package in batch["package"].to_pylist():
                for rows in _records(package):
                    columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns[: 6 + payloads], names[: 6 + payloads])

    schema = RECORD if payloads else RECORD.removesuffix(", payload binary")
    count = max(1, packages.count())  # one row for each package
    return packages.select("package").repartition(count, "package").mapInArrow(read, schema)


def new_folder(df: DataFrame) -> str:
    """An unused folder for packages in the shared work folder."""
    return work_path(df.sparkSession, "web-archives")
