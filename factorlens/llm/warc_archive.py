"""WARC archives written in parallel, with the same files on every run.

Records are sorted into shards by ranges of their key.  A shard's file is rolled
once its compressed size reaches a limit.  Every header and digest is made anew
from the record.  Tasks write under temporary names and report what they wrote in
a manifest; only files that the manifest names are then moved to their final
names, so files of lost or repeated task attempts never enter the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payload bytes of a shard, and compressed bytes at which its file is rolled.
SHARD_BYTES = 32 << 20
ROLL_BYTES = 16 << 20
#: Keys sampled for each shard to find where it begins.
SHARD_SAMPLES = 100
#: Larger archives get larger shards instead of more, and files roll all the same.  This bounds the keys
#: that the driver samples to about 16 MB.
MAX_SHARDS = 50_000
MAX_SAMPLES = 1_000_000

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, temporary string, records long, bytes long, sha256 string"
RECORDS = "key long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
#: Keys are 64 bits; a custom UUID (version 8) has room for them and a copy number.
_VERSION_8 = (8 << 76) | (2 << 62)


def record_id(key: int | None, copy: int = 0) -> str:
    """A record's URN, which holds the key; ``copy`` tells records with equal keys apart."""
    bits = (key or 0) & (2**64 - 1)
    number = (key is None) << 127 | (copy & (2**40 - 1)) << 80 | (bits >> 62) << 64 | bits & (2**62 - 1)
    return f"<urn:uuid:{uuid.UUID(int=number | _VERSION_8)}>"


def record_key(urn: str) -> int | None:
    number = uuid.UUID(urn.strip("<>").removeprefix("urn:uuid:")).int
    if number >> 127:
        return None
    bits = (number >> 64 & 3) << 62 | number & (2**62 - 1)
    return bits - 2**64 if bits >> 63 else bits


def _digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _member(fields: dict[str, str], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    record = f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    return gzip.compress(record, mtime=0)


def _page(key: int | None, copy: int, url: str | None, payload: bytes, refers_to: tuple[int | None] | None, date: str) -> bytes:
    """A response, or a revisit that keeps the HTTP headers and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": record_id(key, copy),
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to:
        fields |= {"WARC-Refers-To": record_id(refers_to[0]), "WARC-Profile": REVISIT_PROFILE}
    return _member(fields, block)


def _store(root: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a URI.  Hadoop's names for S3, s3a and s3n, mean the same store."""
    return pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", root))


class _Roller:
    """Files of one task, written under temporary names."""

    def __init__(self, root: str, date: str, roll_bytes: int) -> None:
        self.fs, self.path = _store(root)
        self.date, self.roll_bytes, self.attempt = date, roll_bytes, uuid.uuid4().hex
        self.fs.create_dir(f"{self.path}/_writing", recursive=True)
        self.out, self.done = None, []

    def add(self, shard: int, member: bytes) -> None:
        if self.out and (shard != self.shard or self.size + len(member) > self.roll_bytes):
            self.close()
        if not self.out:
            self.part = self.part + 1 if self.done and shard == self.shard else 0
            self.shard, self.size, self.records, self.sha = shard, 0, 0, hashlib.sha256()
            self.file = f"shard-{shard:06d}-{self.part:05d}.warc.gz"
            self.temporary = f"_writing/{self.attempt}-{self.file}"
            self.out = self.fs.open_output_stream(f"{self.path}/{self.temporary}", compression=None)
            about = {"WARC-Type": "warcinfo", "WARC-Record-ID": record_id(None, shard << 20 | self.part), "WARC-Date": self.date, "WARC-Filename": self.file, "Content-Type": "application/warc-fields"}
            self._write(_member(about, b"format: WARC File Format 1.1\r\n"))
        self.records += 1
        self._write(member)

    def _write(self, member: bytes) -> None:
        self.out.write(member)
        self.sha.update(member)
        self.size += len(member)

    def close(self) -> None:
        if self.out:
            self.out.close()
            self.out = None
            self.done.append((self.file, self.temporary, self.records, self.size, self.sha.hexdigest()))


def _table(rows: Iterable[tuple], ddl: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [pa.field(n, kinds[k]) for n, k in (x.split() for x in ddl.split(", "))]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=pa.schema(fields))


def _write_shards(root: str, date: str, roll_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = _Roller(root, date, roll_bytes)
        current: tuple | None = None
        winners: dict[bytes, int | None] = {}
        copies = 0
        for batch in batches:
            for i in range(batch.num_rows):
                shard, key, kind, url, html, digest, winner = (batch.column(c)[i].as_py() for c in range(7))
                if current != (shard, key):
                    current, winners, copies = (shard, key), {}, 0
                if kind == 0:
                    winners[digest] = winner
                    continue
                payload = (html or "").encode()
                digest = hashlib.sha1(payload).digest()
                refers_to = (winners[digest],) if digest in winners else None
                files.add(shard, _page(key, copies, url, payload, refers_to, date))
                winners.setdefault(digest, key)  # a repeated row refers to the first
                copies += 1
        files.close()
        yield _table(files.done, MANIFEST)

    return run


def _commit(root: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _store(root)
        for batch in batches:
            for row in batch.to_pylist():
                source, target = f"{path}/{row['temporary']}", f"{path}/{row['file']}"
                if fs.get_file_info(source).type != pafs.FileType.NotFound:
                    fs.move(source, target)
                elif fs.get_file_info(target).size != row["bytes"]:
                    raise FileNotFoundError(target)
            yield batch

    return run


def _first_keys(rows: DataFrame, n: int, shards: int) -> list[int]:
    """The first key of each shard after shard 0, so that all have about the same payload bytes.

    Keys are sampled by their hash, which gives the same shards on every run.
    """
    if shards == 1:
        return []
    sampled = F.pmod(F.xxhash64("key"), F.lit(max(1, n // min(shards * SHARD_SAMPLES, MAX_SAMPLES)))) == 0
    sizes = rows.where(F.col("key").isNotNull() & sampled).groupBy("key").agg(F.sum(F.octet_length("html")))
    keys, size = np.array(sorted(map(tuple, sizes.collect())), np.int64).reshape(-1, 2).T
    total, before = int(size.sum()), np.cumsum(size) - size
    at = np.searchsorted(before, [i * total // shards for i in range(1, shards)])
    return np.unique(keys[at[at < len(keys)]]).tolist()


def _shard(first_keys: list[int]) -> Column:
    """How many of the sorted ``first_keys`` the key reaches, by bisection; none for a null key."""
    if not first_keys:
        return F.lit(0).cast("long")
    known = F.array(*(F.lit(k).cast("long") for k in first_keys))
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(first_keys).bit_length()))))
    reached = lambda at, step: F.when(F.get(known, at + step - 1) <= F.col("key"), at + step).otherwise(at)
    return F.aggregate(steps, F.lit(0), reached).cast("long")


def write_warc(
    pages: DataFrame,
    root: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    date: str = "2000-01-01T00:00:00Z",
    shard_bytes: int = SHARD_BYTES,
    roll_bytes: int = ROLL_BYTES,
) -> None:
    """Write one record for each row of ``pages`` to a new folder ``root`` (a URI that executors reach).

    Of rows with equal payloads, the one with the largest key is a response and the others
    revisit it; of rows that repeat a key and payload, one is the response.  A null payload is
    empty, a null key is smaller than any other, and a null URL is left out.  Other columns are ignored.
    An empty table gives an archive without files.  Shards are ranges of keys with about equal payloads.
    """
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    n, size = rows.agg(F.count("*"), F.sum(F.octet_length("html"))).first()
    shards = min(MAX_SHARDS, max(1, -(-(size or 0) // shard_bytes)))
    shard = _shard(_first_keys(rows, n, shards))

    digests = rows.select("key", F.sha1("html").alias("sha1"))
    groups = digests.groupBy("sha1").agg(F.max("key").alias("winner"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = digests.join(groups, "sha1").where(~F.col("key").eqNullSafe(F.col("winner")))
    none = lambda kind: F.lit(None).cast(kind)
    told = revisits.select(
        "key", F.lit(0).alias("kind"), none("string").alias("url"), none("string").alias("html"), F.unhex("sha1").alias("digest"), "winner"
    ).distinct()
    both = rows.select("key", F.lit(1).alias("kind"), "url", "html", none("binary").alias("digest"), none("long").alias("winner")).unionByName(told)
    dealt = (
        both.select(shard.alias("shard"), "*")
        .repartitionById(shards, F.col("shard").cast("int"))
        .sortWithinPartitions("shard", "key", "kind", "url", "html")
    )
    written = f"{root}/_writing/manifest"
    dealt.mapInArrow(_write_shards(root, date, roll_bytes), MANIFEST).write.parquet(written)
    rows.sparkSession.read.parquet(written).mapInArrow(_commit(root), MANIFEST).write.parquet(f"{root}/manifest")


def _records(stream: io.RawIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every gzip member."""
    inflate, record, data = zlib.decompressobj(31), bytearray(), stream.read(1 << 20)
    while data:
        record += inflate.decompress(data)
        data = inflate.unused_data or stream.read(1 << 20)
        if inflate.eof:
            head, _, rest = bytes(record).partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield fields, rest[: int(fields["Content-Length"])]
            inflate, record = zlib.decompressobj(31), bytearray()


def _read_files(root: str, payloads: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _store(root)
        for name in (n.as_py() for b in batches for n in b.column("file")):
            rows: list[tuple] = []
            held = 0
            with fs.open_input_stream(f"{path}/{name}", compression=None) as stream:
                for fields, block in _records(stream):
                    if fields["WARC-Type"] == "warcinfo":
                        continue
                    http, _, payload = block.partition(b"\r\n\r\n")
                    told = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    revisit = fields["WARC-Type"] == "revisit"
                    if not revisit and _digest(payload) != told:
                        raise ValueError(f"{name}: payload of {fields['WARC-Record-ID']} does not match its digest")
                    size = next(int(x[16:]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length: "))
                    rows.append(
                        (
                            record_key(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
                            record_key(fields["WARC-Refers-To"]) if revisit else None, size, told,
                            payload if payloads and not revisit else None,
                        )
                    )
                    held += len(payload) * payloads + 200
                    if held > 16 << 20:
                        yield _table(rows, RECORDS)
                        rows, held = [], 0
            yield _table(rows, RECORDS)

    return run


def read_warc(spark: SparkSession, root: str, payloads: bool = True) -> DataFrame:
    """The records of an archive that ``write_warc`` wrote, checked against their digests.

    ``payload`` is null for revisits, and for all records unless ``payloads``.
    """
    manifest = spark.read.parquet(f"{root}/manifest").select("file")
    files = manifest.repartition(max(1, manifest.count()), "file")
    return files.mapInArrow(_read_files(root, payloads), RECORDS)
