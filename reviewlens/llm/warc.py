"""Write and read web archives (WARC) compressed with Zstandard and a dictionary of their own."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.session import shared_path, stored

DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"  # a skippable frame that holds the dictionary
DICTIONARY_BYTES = 32 << 10
SAMPLE_BYTES = 2 << 20
CHUNK = 64 << 10
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")


def record_bytes(page: dict, date: str) -> bytes:
    """A response record, or a revisit record that only has the HTTP headers."""
    revisit = page["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n"
    block = http.encode() + (b"" if revisit else page["payload"])
    digest = base64.b32encode(bytes.fromhex(page["payload_digest"])).decode()
    headers = {
        "WARC-Type": page["record_type"], "WARC-Record-ID": f"<urn:page:{page['page_id']}>", "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=":/?#[]@!$&'()*+,;=%~") if page["url"] else None,
        "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Refers-To": f"<urn:page:{page['refers_to']}>" if revisit else None,
        "WARC-Profile": PROFILE if revisit else None, "Content-Type": "application/http;msgtype=response", "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for the records, or none if there are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return None


def write(pages: DataFrame, folder: str, archive_bytes: int = 256 << 20) -> DataFrame:
    """Write ``pages`` to archives in ``folder`` and return their ``path``, ``records`` and ``bytes``.

    Columns: page_id, url, payload (binary), payload_bytes, payload_digest (hex
    SHA-1), record_type and refers_to. Each task writes archives of its own, of
    about ``archive_bytes``; a repeated task writes new ones, and the returned
    table, which is stored, names those of the run that counted.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, date = TaskContext.get(), datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        records = (record_bytes(page, date) for batch in batches for page in batch.to_pylist())
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        number = 0
        while sample := take(records, SAMPLE_BYTES):
            known = dictionary(sample)
            compressor = zstandard.ZstdCompressor(level=3, dict_data=known)
            name = f"pages-{task.partitionId():05d}-{task.taskAttemptId()}-{number:04d}.warc.zst"
            written = count = 0
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                if known:
                    data = known.as_bytes()
                    written += out.write(DICTIONARY_FRAME + len(data).to_bytes(4, "little") + data)
                for record in chain(sample, records):
                    written += out.write(compressor.compress(record))
                    count += 1
                    if written >= archive_bytes and count >= len(sample):
                        break
            number += 1
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count], "bytes": [written]})

    return stored(pages.mapInArrow(run, "path string, records long, bytes long"), "archives")


def take(records: Iterator[bytes], size: int) -> list[bytes]:
    """The next records, up to about ``size`` bytes."""
    taken, total = [], 0
    for record in records:
        taken.append(record)
        total += len(record)
        if total >= size:
            break
    return taken


def frames(stream) -> Iterator[bytes | None]:
    """The content of each frame after the dictionary; None stands for a damaged rest."""
    head = stream.read(8)
    known = None
    if head[:4] == DICTIONARY_FRAME:
        data = stream.read(int.from_bytes(head[4:], "little"))
        if data[:4] == zstandard.FRAME_HEADER:
            data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
        known, head = zstandard.ZstdCompressionDict(data), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=known)
    rest = head or stream.read(CHUNK)
    while rest:
        frame, parts = decompressor.decompressobj(), []
        try:
            while not frame.eof:
                if not rest and not (rest := stream.read(CHUNK)):
                    yield None
                    return
                parts.append(frame.decompress(rest))
                rest = frame.unused_data
        except zstandard.ZstdError:
            yield None
            return
        yield b"".join(parts)
        rest = rest or stream.read(CHUNK)


def parse(data: bytes | None) -> dict:
    """The fields of a record; ``problem`` names what is wrong with it, if anything."""
    if data is None:
        return {"problem": "damaged frame"}
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not version.startswith("WARC/1."):
        return {"problem": "not a WARC record"}
    if missing := [name for name in REQUIRED if not headers.get(name)]:
        return {"problem": f"no {missing[0]}"}
    size = headers["content-length"]
    if not size.isdecimal() or len(rest) != int(size) + 4 or rest[-4:] != b"\r\n\r\n":
        return {"problem": "wrong length"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    stated = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    digest = re.fullmatch(r"sha1:([A-Z2-7]{32})", headers.get("warc-payload-digest", ""))
    record = {
        "record_id": headers["warc-record-id"].strip("<>"), "record_type": headers["warc-type"], "target_uri": headers.get("warc-target-uri"),
        "refers_to": headers["warc-refers-to"].strip("<>") if "warc-refers-to" in headers else None,
        "payload_bytes": int(stated[1]) if stated else len(payload),
        "payload_digest": base64.b32decode(digest[1]).hex() if digest else hashlib.sha1(payload).hexdigest(),
    }
    if record["record_type"] == "revisit":
        return record
    if len(payload) != record["payload_bytes"]:
        return record | {"problem": "wrong payload length"}
    if hashlib.sha1(payload).hexdigest() != record["payload_digest"]:
        return record | {"problem": "wrong payload digest"}
    return record | {"payload": payload}


def read(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in column ``path``, read frame by frame.

    Headers, lengths and digests are checked. A record that fails has the
    reason in ``problem``; what follows a damaged frame in its archive is lost
    and makes one such row. Revisit records have no payload of their own, but
    the length and digest of the full one. Without ``payloads``, these are
    checked but not returned.
    """
    names = ["record_id", "record_type", "target_uri", "refers_to", "payload_bytes", "payload_digest", "payload", "problem"]
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary(), pa.string()]
    schema = pa.schema(zip(names, kinds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_stream(name, compression=None) as stream:
                rows, size = [], 0
                for record in map(parse, frames(stream)):
                    size += len(record.get("payload") or b"")
                    rows.append(record if payloads else record | {"payload": None})
                    if len(rows) >= 1000 or size >= 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    shape = "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary, problem string"
    # Paths are too few bytes for Spark to spread them by itself, so their number is stated: one task per archive.
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(run, shape)


def with_revisits(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 1000) -> DataFrame:
    """The pages as rows for ``write``, with repeated payloads as revisits.

    Of equal payloads of at least ``least_bytes``, the one with the largest ID
    is the response that the others refer to. A null page is empty. Repeated
    rows with that ID are responses too; a page without an ID never is one if
    another has its payload.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("payload_bytes", F.octet_length("payload").cast("long")).withColumn("payload_digest", F.sha1("payload"))
    large = rows.where(F.col("payload_bytes") >= least_bytes)
    first = large.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("refers_to")) & F.col("refers_to").isNotNull(), F.lit(False))
    return rows.join(first, "payload_digest", "left").withColumn("record_type", F.when(revisit, "revisit").otherwise("response")).withColumn(
        "refers_to", F.when(revisit, F.col("refers_to"))
    )


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives on the storage that all executors share."""
    return shared_path(pages.sparkSession, "warc")
