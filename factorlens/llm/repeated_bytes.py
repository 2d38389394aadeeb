"""Repeated passages, removed byte for byte as a suffix array finds them.

Every string of a least length that starts at two or more places is found.  A string's
anchor is the smallest hash among its substrings of half that length, so equal strings have
equal anchors and meet in one task.  Only stretches of text whose anchor occurs twice are sent.
Each task puts its stretches into a Burrows-Wheeler transform and derives the lengths of
common prefixes of neighbouring suffixes by increasing value: intervals of suffixes are
extended backwards, breadth first, and the search stops at the least length.  Neighbours
that no interval has parted by then share a passage.

A banner of 300 bytes on every page gives all its pages one anchor, though nothing longer is
repeated.  Such a group is dealt to many tasks.  They only drop equal stretches; what is left
is cut anew around longer anchors, which tell the pages apart, until every group is small.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlens.llm.shingles import byte_hashes
from factorlens.llm.storage import stored

LEAST_BYTES = 400
#: Starts looked at together, and bytes put into one transform unless a single anchor has more.
TILE = 1 << 19
BATCH_BYTES = 1 << 20
#: Stretches around one anchor that one task compares; larger groups are split.
GROUP_STRETCHES = 8000


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` of every run of ``width`` values."""
    span = 1
    while span * 2 <= width:
        values, span = pick(values[:-span], values[span:]), span * 2
    return pick(values[: len(values) - (width - span)], values[width - span :])


class _Stretches(NamedTuple):
    """Runs of starts whose strings share an anchor."""

    anchor: np.ndarray
    owner: np.ndarray  # the text of each
    first: np.ndarray  # its first start
    last: np.ndarray  # the start after its last
    twice: np.ndarray  # whether the anchor comes more than once in it


def _stretches(data: np.ndarray, ends: np.ndarray, least: int, gram: int) -> Iterator[_Stretches]:
    """The stretches of joined texts, tile by tile.  Strings that would run over a text's end are in none."""
    for at in range(0, len(data) - least + 1, TILE):
        hashes = byte_hashes(data[at : at + TILE + least - 1], gram)
        anchor = _sliding(hashes, least - gram + 1, np.minimum)
        starts = np.arange(at, at + len(anchor))
        owner = np.searchsorted(ends, starts, side="right")
        anchor[starts + least > ends[owner]] = 0
        first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])))
        last = np.append(first[1:], len(anchor))
        first, last = first[anchor[first] != 0], last[anchor[first] != 0]
        anchor, owner = anchor[first], owner[first]
        span = last - first + least - gram
        begin = np.cumsum(span) - span
        inside = hashes[np.arange(span.sum()) + np.repeat(first - begin, span)]
        twice = np.add.reduceat(inside == np.repeat(anchor, span), begin, dtype=np.int64) > 1 if len(first) else first > 0
        yield _Stretches(anchor, owner, at + first, at + last, twice)


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes, and where each text ends."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]], ends[1:] - ends[0]


def _find_anchors(least: int, gram: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The anchors of each text: one for each stretch, and one more if it comes again in the same stretch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 256) for b in batches for at in range(0, b.num_rows, 256)):
            data, ends = _joined(batch.column("text"))
            found, owner = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for part in _stretches(data, ends, least, gram):
                found.append(np.repeat(part.anchor, 1 + part.twice))
                owner.append(np.repeat(part.owner, 1 + part.twice))
            values, owners = np.concatenate(found).view(np.int64), np.concatenate(owner)
            cuts = np.searchsorted(owners, np.arange(batch.num_rows + 1)).astype(np.int32)
            anchors = pa.ListArray.from_arrays(pa.array(cuts), pa.array(values))
            size = pa.array(np.diff(ends, prepend=0), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("key"), size, anchors], names=["key", "size", "anchors"])

    return run


def _cut_stretches(least: int, gram: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Stretches around anchors that occur more than once, dealt to the parts of their anchor's group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 64) for b in batches for at in range(0, b.num_rows, 64)):
            data, ends = _joined(batch.column("text"))
            begins = np.append(0, ends[:-1])
            anchors = batch.column("anchors").flatten()
            wanted, at = np.unique(anchors.field("anchor").to_numpy().view(np.uint64), return_index=True)
            parts = anchors.field("parts").to_numpy()[at]
            keys = batch.column("key").to_pylist()
            digests, bases = [k[:16] for k in keys], np.array([int.from_bytes(k[16:]) for k in keys])
            rows = []
            for found in _stretches(data, ends, least, gram):
                place = np.minimum(np.searchsorted(wanted, found.anchor), len(wanted) - 1)
                keep = wanted[place] == found.anchor
                anchor, owner, first, last = (x[keep] for x in found[:4])
                start = first - begins[owner] + bases[owner]
                columns = anchor.view(np.int64), parts[place[keep]], owner, start, first, last + least - 1
                for value, split, text, begin, a, b in zip(*(c.tolist() for c in columns)):
                    part = zlib.crc32(digests[text], begin & 0xFFFFFFFF) % split
                    rows.append((value, part, split > 1, digests[text], begin, data[a:b].tobytes()))
            columns = zip(*rows) if rows else [()] * 6
            types = pa.int64(), pa.int32(), pa.bool_(), pa.binary(), pa.int64(), pa.binary()
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, types)],
                names=["anchor", "part", "split", "digest", "start", "stretch"],
            )

    return run


def _suffix_order(symbols: np.ndarray, least: int) -> np.ndarray:
    """Starts of all suffixes, sorted by their first ``least`` symbols or more."""
    n = len(symbols)
    padded = np.append(symbols, np.zeros(8, np.uint8))
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key <<= np.uint64(8)
        key |= padded[i : i + n]
    known = 8
    while True:
        order = np.argsort(key).astype(np.int32)
        key = key[order]
        new = np.append(True, key[1:] != key[:-1])
        if known >= least or new.all():
            return order
        rank = np.zeros(n + known, np.uint32)
        rank[order] = np.cumsum(new, dtype=np.uint32)
        key[:] = rank[:n]
        key *= np.uint64(n + 1)
        key += rank[known:]
        known *= 2


def repeated_starts(symbols: np.ndarray, least: int) -> np.ndarray:
    """Whether the ``least`` symbols from each start also start elsewhere.

    ``parted[i]`` is set once the suffixes i-1 and i of the sorted order are known to differ, which
    happens at step k if they share k symbols.  An interval holds the suffixes that begin with one
    string; each step puts every possible symbol before the strings whose end was new.

    Places take 4 bytes each, and intervals are extended ``TILE`` suffixes at a time, so that memory
    stays near 60 bytes for each symbol.
    """
    n = len(symbols)
    order = _suffix_order(symbols, least)
    before = symbols[order - 1]  # the transform
    by_symbol = np.argsort(before, kind="stable").astype(np.int32)
    extended = np.empty(n, np.int32)  # the place of a suffix after its preceding symbol is put before it
    extended[by_symbol] = np.arange(n, dtype=np.int32)
    ordered = before[by_symbol]
    same = ordered[1:] == ordered[:-1]
    following, preceding = np.full(n, n, np.int32), np.full(n, -1, np.int32)  # next and last place with the same symbol
    following[by_symbol[:-1][same]] = by_symbol[1:][same]
    preceding[by_symbol[1:][same]] = by_symbol[:-1][same]
    del before, by_symbol, ordered, same

    def extend(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the extended intervals begin, and where they end."""
        size = high - low
        ends = np.cumsum(size, dtype=np.int32)
        inside = np.arange(ends[-1], dtype=np.int32) + np.repeat(low - ends + size, size)
        first = extended[inside[preceding[inside] < np.repeat(low, size)]]
        return first, extended[inside[following[inside] >= np.repeat(high, size)]] + np.int32(1)

    parted = np.zeros(n + 1, bool)
    parted[[0, n]] = True
    low, high = np.array([0], np.int32), np.array([n], np.int32)
    for _ in range(least):
        reached = np.cumsum(high - low, dtype=np.int64)
        cuts = np.unique(np.searchsorted(reached, np.arange(TILE, reached[-1], TILE)) + 1)
        parts = [extend(a, b) for a, b in zip(np.split(low, cuts), np.split(high, cuts)) if len(a)]
        first, last = (np.sort(np.concatenate(x)) for x in zip(*parts))
        new = ~parted[last] | (last == n)
        low, high = first[new], last[new]
        parted[high] = True
        if not len(low):
            break
    alike = ~parted[1:] | ~parted[:-1]
    found = np.zeros(n, bool)
    found[order] = alike
    return found


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _search(least: int, gram: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Spans of each text that repeat, from stretches sorted by anchor and part.

    A stretch that comes again repeats as a whole, so only its first copy is held and searched.  The
    first copies of a split group are not searched here but returned, with their bytes as ``rest``.
    """
    # All strings around an anchor of full length are equal, however many of them a stretch holds.
    known_by = least if gram == least else None

    def found(held: dict[tuple[int, bytes], list]) -> list[tuple]:
        group: dict[int, int] = {}
        for anchor, _ in held:
            group[anchor] = group.get(anchor, 0) + 1
        rows = [(d, s, s + len(x), None) for d, s, x, again in held.values() if again]
        # A stretch alone with its anchor that came again has nothing left to find.
        open_ = [(x, d, s) for (a, _), (d, s, x, again) in held.items() if group[a] > 1 or not again]
        if not open_:
            return rows
        symbols = np.frombuffer(b"\xff".join(x for x, _, _ in open_) + b"\xff", np.uint8) + np.uint8(1)
        starts = repeated_starts(symbols, least)
        begin = 0
        for stretch, digest, start in open_:
            hits = np.flatnonzero(starts[begin : begin + len(stretch) - least + 1])
            begin += len(stretch) + 1
            if len(hits):
                cuts = np.flatnonzero(np.diff(hits) > least) + 1
                rows += [(digest, start + int(h[0]), start + int(h[-1]) + least, None) for h in np.split(hits, cuts)]
        return rows

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * 4
        types = pa.binary(), pa.int64(), pa.int64(), pa.binary()
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, types)], names=["digest", "begin", "end", "rest"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, bytes], list] = {}
        passed: dict[bytes, tuple | None] = {}  # first copies of the split group's part, until they come again
        size, last = 0, None
        for batch in batches:
            rows: list[tuple] = []
            for anchor, part, split, digest, start, stretch in zip(*(c.to_pylist() for c in batch.columns)):
                if (anchor, part) != last:
                    passed = {}
                    if size > BATCH_BYTES:
                        yield table(found(held))
                        held, size = {}, 0
                last = anchor, part
                whole, same = (digest, start, start + len(stretch), None), stretch[:known_by]
                if split and same in passed:
                    rows += [whole, *filter(None, [passed[same]])]
                    passed[same] = None
                elif split:
                    rows.append((*whole[:3], stretch))
                    passed[same] = whole
                elif (anchor, same) in held:
                    held[anchor, same][3] = True
                    rows.append(whole)
                else:
                    held[anchor, same] = [digest, start, stretch, False]
                    size += len(stretch)
            yield table(rows)
        yield table(found(held))

    return run


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merged spans of each text, and its other bytes."""
    for batch in batches:
        merged, kept = [], []
        for text, found in zip(batch.column("text").to_pylist(), batch.column("found").to_pylist()):
            spans = _merged([(x["begin"], x["end"]) for x in found])
            raw, edges = text.encode(), [0, *(e for span in spans for e in span), None]
            merged.append([{"begin": a, "end": b} for a, b in spans])
            kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
        spans_type = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("digest"), pa.array(merged, spans_type), pa.array(kept, pa.binary())],
            names=["digest", "spans", "kept"],
        )


def _compare(rows: DataFrame, least: int, gram: int, group: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Each text's anchors and copies, the texts with a repeated anchor, and what the search returns for them.

    A text's ``key`` is its digest; that of a stretch is the digest of its text and, in 8 bytes, its start.
    """
    anchors = stored(
        rows.mapInArrow(_find_anchors(least, gram), "key binary, size long, anchors array<long>")
        .groupBy("key").agg(F.first("size").alias("size"), F.first("anchors").alias("anchors"), F.count("*").alias("copies")),
        "anchors",
    )
    placed = anchors.select("key", "copies", F.explode("anchors").alias("anchor"))
    repeated = placed.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    parts = repeated.select("anchor", F.ceil(F.col("n") / group).cast("int").alias("parts"))
    wanted = placed.join(parts, "anchor").groupBy("key", "copies").agg(F.collect_set(F.struct("anchor", "parts")).alias("anchors"))
    texts = stored(rows.groupBy("key").agg(F.first("text").alias("text")).join(wanted, "key"), "texts-with-repeats")
    cut = texts.select("key", "text", "anchors").mapInArrow(
        _cut_stretches(least, gram), "anchor long, part int, split boolean, digest binary, start long, stretch binary"
    )
    searched = cut.repartition("anchor", "part").sortWithinPartitions("anchor", "part").mapInArrow(
        _search(least, gram), "digest binary, begin long, end long, rest binary"
    )
    return anchors, texts, stored(searched, "repeated-spans")


def cut_repeated_passages(
    docs: DataFrame, text: str = "text", least: int = LEAST_BYTES, group_stretches: int = GROUP_STRETCHES
) -> DataFrame:
    """``digest`` (MD5 of the text), removed ``spans`` and ``kept`` bytes of every text that loses something.

    A byte goes if it lies in a string of ``least`` bytes that starts at another place too, in the
    same text or another.  There is one row for each different text; spans are sorted and apart.
    Texts are read as UTF-8, and nulls as empty.  Other columns are ignored.

    A task compares at most about ``group_stretches`` (four or more) stretches around one anchor.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.unhex(F.md5(content)).alias("key"), content.alias("text")).where(F.octet_length("text") >= least)
    gram = least // 2
    anchors, texts, searched = _compare(rows, least, gram, group_stretches)
    spans = searched.where("rest IS NULL")
    while not (rest := searched.where("rest IS NOT NULL")).isEmpty():
        gram = least - (least - gram) // 4
        start = F.unhex(F.lpad(F.hex("begin"), 16, "0"))
        left = rest.select(F.concat("digest", start).alias("key"), F.col("rest").alias("text"))
        searched = _compare(left, least, gram, group_stretches)[2]
        spans = spans.unionByName(searched.where("rest IS NULL"))

    found = spans.groupBy("digest").agg(F.collect_list(F.struct("begin", "end")).alias("found"))
    cut = texts.where("copies = 1").select(F.col("key").alias("digest"), "text").join(found, "digest").mapInArrow(
        _cut_out, "digest binary, spans array<struct<begin:long,end:long>>, kept binary"
    )
    # A text with copies goes as a whole; it was searched for the sake of others.
    whole = anchors.where("copies > 1").select(
        F.col("key").alias("digest"),
        F.array(F.struct(F.lit(0).cast("long").alias("begin"), F.col("size").alias("end"))).alias("spans"),
        F.lit(b"").alias("kept"),
    )
    return cut.unionByName(whole)
