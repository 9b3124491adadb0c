"""Archives, shards and packed sequences: round trips and the laws they promise."""

from __future__ import annotations

import hashlib
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlens.llm import packing, queries, sharding, warc


def test_archives_round_trip(spark):
    rows = [(1, "https://a.example/ x", "é" * 800), (2, None, "é" * 800), (3, "u", None), (4, "u", "short"), (5, "u", "short"), (None, "u", "é" * 800), (6, "u", "\r\n\r\n" * 400)]
    pages = warc.with_revisits(spark.createDataFrame(rows, "page_id long, url string, html string"))
    records = warc.read(warc.write(pages, warc.archive_folder(pages))).collect()
    assert all(r["problem"] is None for r in records)
    got = {(r["record_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"], None if r["payload"] is None else bytes(r["payload"])) for r in records}
    want = set()
    for page_id, _, html in rows:
        data = (html or "").encode()
        revisit = html == "é" * 800 and page_id != 2
        want.add((f"urn:page:{page_id}", "revisit" if revisit else "response", "urn:page:2" if revisit else None, len(data), hashlib.sha1(data).hexdigest(), None if revisit else data))
    assert got == want


def test_archives_are_read_by_many_tasks(spark):
    rows = [(n, f"https://a.example/{n}", "text " * 300) for n in range(400)]
    archives = warc.write(spark.createDataFrame(rows, "page_id long, url string, html string").transform(warc.with_revisits).repartition(6), warc.archive_folder(spark.range(1)))
    assert archives.count() == 6
    assert warc.read(archives).groupBy(F.spark_partition_id()).count().count() >= 4
    assert warc.read(archives.limit(0)).count() == 0


def test_archived_pages(spark, small):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{small}/pages.parquet").collect()}
    first = {}
    for page_id, data in pages.items():
        first[data] = max(page_id, first.get(data, page_id))
    found = {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in queries.archived_pages(spark, small).collect()}
    assert found == {
        n: (len(d), hashlib.sha1(d).hexdigest(), *(("revisit", first[d]) if len(d) >= 1000 and first[d] != n else ("response", None))) for n, d in pages.items()
    }


def test_archives_begin_with_their_dictionary(spark):
    rows = [(n, f"https://a.example/{n}", " ".join(f"word{n * k % 997}" for k in range(200))) for n in range(600)]
    pages = warc.with_revisits(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1))
    archives = warc.write(pages, warc.archive_folder(pages)).collect()
    assert sum(a["records"] for a in archives) == len(rows)
    for archive in archives:
        with open(archive["path"].removeprefix("file:"), "rb") as file:
            data = file.read()
        assert data[:4] == b"\x5d\x2a\x4d\x18" and len(data) == archive["bytes"]


@pytest.mark.parametrize("packed", [None, False, True])
def test_archives_of_other_writers_are_read(spark, tmp_path, packed):
    page = {"record_type": "response", "url": "u", "refers_to": None}
    payloads = [" ".join(f"word{n * k % 997}" for k in range(200)).encode() for n in range(600)]
    records = [
        warc.record_bytes(page | {"page_id": n, "payload": p, "payload_bytes": len(p), "payload_digest": hashlib.sha1(p).hexdigest()}, "2024-01-01T00:00:00Z")
        for n, p in enumerate(payloads)
    ]
    known, head = None, b""
    if packed is not None:
        known = zstandard.train_dictionary(8192, records)
        data = known.as_bytes()
        if packed:
            stream = zstandard.ZstdCompressor().compressobj()
            data = stream.compress(data) + stream.flush()
        head = b"\x5d\x2a\x4d\x18" + len(data).to_bytes(4, "little") + data
    compressor = zstandard.ZstdCompressor(dict_data=known)
    path = tmp_path / "other.warc.zst"
    path.write_bytes(head + b"".join(map(compressor.compress, records)))
    read = warc.read(spark.createDataFrame([(path.as_uri(),)], "path string")).collect()
    assert {(r["record_id"], bytes(r["payload"]), r["problem"]) for r in read} == {(f"urn:page:{n}", p, None) for n, p in enumerate(payloads)}


@pytest.mark.parametrize("data, problem", [
    (None, "damaged frame"), (b"WARC/1.1\r\nWARC-Type: response\r\n\r\n", "no warc-record-id"), (b"hello", "not a WARC record"),
    (b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <a:b>\r\nWARC-Date: x\r\nContent-Length: 9\r\n\r\nabc\r\n\r\n", "wrong length"),
])
def test_damaged_records_are_named(data, problem):
    assert warc.parse(data)["problem"] == problem


def test_shards_are_even_and_keep_copies_together(spark, documents):
    texts = [f"text {n // 3}" for n in range(600)] + ["giant"] * 700 + [f"single {n}" for n in range(1700)]
    placed = sharding.shard(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shards=7).collect()
    slots, homes = defaultdict(list), defaultdict(set)
    for row in placed:
        slots[row["shard"]].append(row["slot"])
        homes[texts[row["doc_id"]]].add(row["shard"])
    sizes = [len(s) for s in slots.values()]
    assert len(placed) == 3000 and len(slots) == 7 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert np.mean([len(h) == 1 for h in homes.values()]) > 0.98
    assert sharding.shard(documents).count() == documents.count()
    assert sharding.shard(documents.limit(0)).count() == 0


def test_every_token_is_packed_once(documents):
    pieces = packing.pack(documents, packing.tokenizer_file()).collect()
    encode = packing.encoding(packing.tokenizer_file()).encode_ordinary
    want = sorted((row["doc_id"] or 0, tuple(encode(row["text"] or "") + [1])) for row in documents.collect())
    tokens, sequences = defaultdict(dict), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p["tokens"], "<u4")
        assert len(ids) == p["length"]
        tokens[p["doc_id"] or 0].setdefault(p["start"], []).append(ids)
        sequences[p["sequence_id"]].append((p["offset"], p["length"], p["tier"]))
    assert sum(p["length"] for p in pieces) == sum(len(ids) for _, ids in want)
    for doc_id in (1, 3, 7):
        assert np.concatenate([tokens[doc_id][s][0] for s in sorted(tokens[doc_id])]).tolist() == list(dict(want)[doc_id])
    short = 0
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _, _ in parts] == [sum(n for _, n, _ in parts[:i]) for i in range(len(parts))]
        short += sum(n for _, n, _ in parts) < parts[0][2]
    assert short <= documents.rdd.getNumPartitions()


def test_tokens_equal_those_of_the_tokenizers_library(spark, small):
    # Made-up texts with the name of a token in them, as pages about language models have it.
    texts = ["word" + " " * 3_000_000 + "word", "\n" * 5000 + "\x1c" * 5000 + " x", "a" * 200_000, "end" + "\u3000\n" * 2000]
    texts += ["<|endoftext|>" + "\t" * 1500 + "<|endoftext|>", "a  <|endoftext|> b", "<|endoftext|>", "it's<|endoftext|><|endoftext|>\n\n x", "<|endoftext |>", "tab\t\t é 👍🏽 12345 \u00a0 ", " \r\n "]
    texts += [r["text"] for r in spark.read.parquet(f"{small}/documents.parquet").where("text is not null").select("text").collect()]
    pieces = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), packing.tokenizer_file()).collect()
    got = defaultdict(list)
    for piece in sorted(pieces, key=lambda p: p["start"]):
        got[piece["doc_id"]] += np.frombuffer(piece["tokens"], "<u4").tolist()
    reference = Tokenizer.from_str(packing.tokenizer_file().decode())
    assert reference.encode(texts[6], add_special_tokens=False).ids == [50256]
    assert got == {n: [*reference.encode(text, add_special_tokens=False).ids, 1] for n, text in enumerate(texts)}


def test_packing_time_grows_with_the_pieces():
    """Four times the short documents take about four times as long, and all windows are full."""

    def seconds(documents: int) -> float:
        packer, began, windows = packing.Packer(), time.perf_counter(), []
        for n in range(documents):
            packer.add(1 + n * 7919 % 300, n, 0)
        while packer.tokens:
            windows.append(packer.window())
        took = time.perf_counter() - began
        assert sum(length for _, taken in windows for length, _, _ in taken) == sum(1 + n * 7919 % 300 for n in range(documents))
        assert sum(sum(length for length, _, _ in taken) < tier for tier, taken in windows) <= 1
        return took

    seconds(20_000)
    assert seconds(320_000) < 10 * seconds(80_000)


def test_packed_documents(spark, small):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    encode = Tokenizer.from_str(packing.tokenizer_file().decode()).encode
    found, sequences = defaultdict(list), defaultdict(list)
    for row in queries.packed_documents(spark, small).collect():
        found[row["doc_id"]].append((row["start"], row["length"], row["ids_crc32"], row["doc_tokens"]))
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids, at = [*encode(text or "", add_special_tokens=False).ids, 1], 0
        for start, length, checksum, tokens in sorted(found[doc_id]):
            assert start == at and tokens == len(ids) and checksum == zlib.crc32(np.array(ids[at : at + length], "<u4").tobytes())
            at += length
        assert at == len(ids)
    for pieces in sequences.values():
        ends = [0] + [offset + length for offset, length in sorted(pieces)]
        assert ends[:-1] == [offset for offset, _ in sorted(pieces)] and ends[-1] <= 2048


def test_packing_nothing(documents):
    assert packing.pack(documents.limit(0), packing.tokenizer_file()).count() == 0
