"""WARC archives as seekable Zstandard bundles.

A bundle is a file of independent frames, each with a group of records, and ends in the seek table of
the seekable Zstandard format, so that any frame can be read alone and ordinary tools can still
decompress the whole file. An index maps each record to its frame and its place there.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horaria.llm.tables import saved
from horaria.llm.words import as_bytes
from horaria.session import scratch_path

FRAME_BYTES = 1_000_000
BUNDLE_BYTES = 500_000_000
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1


def _record(key: str | None, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC record. A revisit has the HTTP headers of the page but no body."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (b"" if refers_to else payload)
    fields = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", key and f"<urn:page:{key}>"),
              ("WARC-Target-URI", url and " ".join(url.split())), ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("WARC-Refers-To", refers_to and f"<urn:page:{refers_to}>"),
              ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def records(frame: bytes) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Header fields, HTTP headers and payload of each record of a decompressed frame."""
    at = 0
    while at < len(frame):
        end = frame.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in frame[at:end].decode().split("\r\n")[1:])
        block = frame[end + 4:end + 4 + int(fields["Content-Length"])]
        http, _, payload = block.partition(b"\r\n\r\n")
        yield fields, http, payload
        at = end + 8 + len(block)


class _Bundle:
    """Writes one file frame by frame, and its seek table at the end."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self.path, self._out = path, system.open_output_stream(name, compression=None)
        self._compressor, self._frames, self.size = zstandard.ZstdCompressor(level=3), [], 0

    def add(self, frame: bytes) -> tuple[int, int]:
        """Where the frame begins, and its compressed size."""
        data, at = self._compressor.compress(frame), self.size
        self._out.write(data)
        self._frames.append((len(data), len(frame)))
        self.size += len(data)
        return at, len(data)

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *sizes) for sizes in self._frames)
        foot = struct.pack("<IBI", len(self._frames), 0, SEEKABLE)
        self._out.write(struct.pack("<II", SKIPPABLE, len(table) + len(foot)) + table + foot)
        self._out.close()


def write(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
          least_bytes: int = 1000) -> DataFrame:
    """Archives every page below ``folder`` and returns the index.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest key is stored and the
    others refer to it; repeated rows with that key are each stored. A null payload is empty; a null key is
    no target. ``folder`` must exist and be one that all executors reach (a mounted path, or an address that
    ``pyarrow.fs`` knows). The index has ``key`` (string), ``file``, ``frame_at``, ``frame_bytes``, ``record_at``
    (in the decompressed frame). A repeated task writes a file of its own; the index names the one that counts.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), body.alias("payload"))
    long = F.octet_length("payload") >= least_bytes
    # Only payloads that occur more than once, so that this side of the join is small.
    repeated = saved(rows.where(long).groupBy(F.sha1("payload").alias("digest")).agg(
        F.max("key").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    rows = rows.withColumn("digest", F.when(long, F.sha1("payload"))).join(repeated, "digest", "left").select(
        F.col("key").cast("string").alias("key"), "url", "payload",
        F.when(~F.col("key").eqNullSafe(F.col("stored")), F.col("stored")).cast("string").alias("refers_to"))
    schema = pa.schema([("key", pa.string()), ("file", pa.string()), ("frame_at", pa.int64()),
                        ("frame_bytes", pa.int64()), ("record_at", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        bundle, number, parts, keys, size = None, 0, [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal parts, keys, size
            at, length = bundle.add(b"".join(parts))
            places = list(accumulate(map(len, parts[:-1]), initial=0))
            out = [keys, [bundle.path] * len(keys), [at] * len(keys), [length] * len(keys), places]
            parts, keys, size = [], [], 0
            return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(out, schema)], schema=schema)

        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("key", "url", "refers_to")]
            for one, link, target, content in zip(*columns, as_bytes(batch.column("payload"))):
                if bundle is None:
                    bundle = _Bundle(f"{folder}/{task.partitionId():06d}-{number:04d}-{task.taskAttemptId()}.warc.zst")
                    number += 1
                parts.append(_record(one, link, content, target))
                keys.append(one)
                size += len(parts[-1])
                if size >= FRAME_BYTES:
                    yield flush()
                    if bundle.size >= BUNDLE_BYTES:
                        bundle.close()
                        bundle = None
        if parts:
            yield flush()
        if bundle:
            bundle.close()

    return saved(rows.mapInArrow(run, "key string, file string, frame_at long, frame_bytes long, record_at long"),
                 "archive-index")


def new_folder(pages: DataFrame) -> str:
    """A new folder for archives below the shared checkpoint folder."""
    path = scratch_path(pages.sparkSession, "archives")
    system, name = fs.FileSystem.from_uri(path)
    system.create_dir(name, recursive=True)
    return path


def read(index: DataFrame, frames_per_task: int = 16) -> DataFrame:
    """All records of the frames that ``index`` names, read back from the bundles.

    ``key`` (string), ``payload_bytes``, ``payload_digest`` (SHA-1, hex), ``record_type``, ``refers_to``. Stored payloads
    are hashed anew and compared with their record; revisits tell size and digest of the full payload.
    """
    frames = index.select("file", "frame_at", "frame_bytes").distinct()
    frames = frames.repartition(max(1, frames.count() // frames_per_task), "file", "frame_at")
    schema = pa.schema([("key", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.string())])
    page = lambda value: value and value.removeprefix("<urn:page:").removesuffix(">")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, at, length in zip(*(column.to_pylist() for column in batch.columns)):
                system, name = fs.FileSystem.from_uri(path)
                with system.open_input_file(name) as file:
                    frame = zstandard.ZstdDecompressor().decompress(file.read_at(length, at))
                out = []
                for fields, http, payload in records(frame):
                    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
                    if fields["WARC-Type"] == "response" and hashlib.sha1(payload).digest() != digest:
                        raise ValueError(f"{path}: the payload of {fields.get('WARC-Record-ID')} has another digest")
                    out.append((page(fields.get("WARC-Record-ID")), int(http.rpartition(b": ")[2]), digest.hex(),
                                fields["WARC-Type"], page(fields.get("WARC-Refers-To"))))
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out), schema)], schema=schema)

    return frames.mapInArrow(run, "key string, payload_bytes long, payload_digest string, record_type string, refers_to string")
