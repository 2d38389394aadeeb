"""N-gram Jaccard join with a MinHash LSH forest.

Every text gets a label in each of several trees: a row of MinHash values.  Sorted labels are a
tree's prefix trie, in which texts that share a prefix stand side by side.  Texts first meet on
whole labels.  Then the matched prefixes are shortened, one tree at a time and always where that
adds the fewest meetings for the recall it gains, until a pair at the threshold meets as often as
wanted.  Texts that met are compared exactly, on all their shingles, before they form classes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlens.llm.components import connected_components
from factorlens.llm.shingles import shingle_hashes
from factorlens.llm.storage import stored
from factorlens.llm.words import plain

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 36
LABEL_LENGTH = 10
RECALL = 0.999
#: Texts and words compared in one task; larger groups are split into pairs of blocks.
BLOCK_TEXTS = 2000
BLOCK_WORDS = 2_000_000
_SLICE = 512
_LABEL_BYTES = 1 + 2 * LABEL_LENGTH


def shortest_prefix(
    threshold: float = THRESHOLD, recall: float = RECALL, trees: int = TREES, longest: int = LABEL_LENGTH
) -> int:
    """The longest prefix that gives the wanted recall if all trees use it; no tree needs a shorter one."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def prefix_lengths(
    meetings: dict[tuple[int, int], int], threshold: float = THRESHOLD, recall: float = RECALL,
    trees: int = TREES, longest: int = LABEL_LENGTH,
) -> list[int]:
    """How long a prefix texts must share in each tree.

    ``meetings`` counts, by tree and length, the texts that share a prefix of just that length with
    the one before them in sorted order.  Those are what shortening the tree's prefix adds.
    """
    floor = shortest_prefix(threshold, recall, trees, longest)
    lengths = [longest] * trees
    missed = lambda length: math.log1p(-(threshold**length))

    def worth(tree: int) -> float:
        shorter = lengths[tree] - 1
        return (missed(shorter + 1) - missed(shorter)) / (1 + meetings.get((tree, shorter), 0))

    while sum(map(missed, lengths)) > math.log(1 - recall) and max(lengths) > floor:
        lengths[max((t for t in range(trees) if lengths[t] > floor), key=worth)] -= 1
    return lengths


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's labels: the number of the tree in one byte, then two bytes of each MinHash value."""
    random = np.random.default_rng(1)
    factors = random.integers(0, 2**31, (TREES * LABEL_LENGTH, 2)).astype(np.uint32)
    for batch in (b.slice(at, _SLICE) for b in batches for at in range(0, b.num_rows, _SLICE)):
        hashes, made = shingle_hashes(batch.column("said"), SHINGLE_WORDS)
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        full = made > 0
        starts = (np.cumsum(made) - made)[full]
        labels = np.zeros((len(starts), TREES, _LABEL_BYTES), np.uint8)
        labels[:, :, 0] = np.arange(TREES)
        if len(starts):
            for i, (mask, factor) in enumerate(factors):
                tree, place = divmod(i, LABEL_LENGTH)
                least = np.minimum.reduceat((short ^ mask) * (factor * np.uint32(2) + np.uint32(1)), starts)
                # The low bytes, as the high ones of a minimum are mostly zero.
                labels[:, tree, 1 + 2 * place] = least >> np.uint32(8) & np.uint32(255)
                labels[:, tree, 2 + 2 * place] = least & np.uint32(255)
        flat = pa.FixedSizeBinaryArray.from_buffers(
            pa.binary(_LABEL_BYTES), len(starts) * TREES, [None, pa.py_buffer(labels.tobytes())]
        ).cast(pa.binary())
        ends = np.append(0, np.cumsum(full * TREES)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), batch.column("content"), pa.array(made, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), flat)],
            names=["key", "content", "shingles", "labels"],
        )


def _walk(shortest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Walk sorted labels and tell where texts meet.

    For each text that shares ``shortest`` values or more with the one before it: how many
    (``shared``), and for each such length the text with which that prefix starts (``firsts``).  The first and
    the last text walked are returned with their labels too.  Walking those in turn joins the prefixes of all walks.
    """
    lengths = range(shortest, LABEL_LENGTH + 1)

    def rows(keys: np.ndarray, trees: np.ndarray, shared: np.ndarray, firsts: np.ndarray, edge: bytes | None) -> pa.RecordBatch:
        ends = np.arange(len(keys) + 1, dtype=np.int32) * len(lengths)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(keys), pa.array(trees.astype(np.int32)), pa.array(shared.astype(np.int32)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(firsts.ravel())),
                pa.array([edge] * len(keys), pa.binary()),
            ],
            names=["key", "tree", "shared", "firsts", "edge"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            key = batch.column("key").to_numpy()
            fixed = batch.column("label").cast(pa.binary(_LABEL_BYTES))
            label = np.frombuffer(fixed.buffers()[1], np.uint8)[fixed.offset * _LABEL_BYTES :][: n * _LABEL_BYTES].reshape(n, -1)
            known = np.repeat(key[:, None], len(lengths), axis=1)
            if "firsts" in batch.schema.names:
                known = batch.column("firsts").flatten().to_numpy().reshape(n, -1)
            edge = lambda i, firsts: rows(key[[i]], label[[i], 0], np.zeros(1), firsts, label[i].tobytes())
            if last is None:
                last = label[0] + np.uint8(1), np.zeros(len(lengths), np.int64)  # shares no byte
                yield edge(0, known[:1])
            same = np.logical_and.accumulate(label == np.vstack([last[0], label[:-1]]), axis=1).sum(axis=1)
            shared = (same - 1) // 2
            firsts = np.empty((n, len(lengths)), np.int64)
            for i, length in enumerate(lengths):
                start = np.maximum.accumulate(np.where(shared < length, np.arange(n), -1))
                firsts[:, i] = np.where(start < 0, last[1][i], known[start, i])
            met = shared >= shortest
            yield rows(key[met], label[met, 0], shared[met], firsts[met], None)
            last = label[-1].copy(), firsts[-1].copy()
            final = edge(n - 1, firsts[-1:])
        if last is not None:
            yield final

    return run


def _meetings(labels: DataFrame, threshold: float) -> DataFrame:
    """Each text ``a`` that shares a long enough prefix with others in a ``tree``, and ``b``, the first of them.

    Labels are sorted over all tasks by range, so a prefix that very many texts share is split like any other.
    """
    shortest = shortest_prefix(threshold)
    schema = "key long, tree int, shared int, firsts array<long>, edge binary"
    walked = stored(
        labels.repartitionByRange("label", "key").sortWithinPartitions("label", "key").mapInArrow(_walk(shortest), schema),
        "meetings",
    )
    edges = walked.where("edge IS NOT NULL").select("key", F.col("edge").alias("label"), "firsts")
    joined = edges.repartition(1).sortWithinPartitions("label", "key").mapInArrow(_walk(shortest), schema)
    within, across = walked.where("edge IS NULL"), stored(joined.where("edge IS NULL"), "joined-meetings")
    # At most one row for each tree and length.
    counts = {(r["tree"], r["shared"]): r["count"] for r in within.groupBy("tree", "shared").count().collect()}
    length = F.get(F.lit(prefix_lengths(counts, threshold)), F.col("tree"))
    met = lambda rows: rows.where(F.col("shared") >= length).select(
        F.col("key").alias("a"), F.get("firsts", length - shortest).alias("b"), "tree"
    )
    # Two rows for each task at most, so they can be broadcast.
    earlier = F.broadcast(met(across).select("tree", F.col("a").alias("b"), F.col("b").alias("first")))
    return met(within).join(earlier, ["tree", "b"], "left").select(
        "a", F.coalesce("first", "b").alias("b"), "tree"
    ).unionAll(met(across))


def _blocks(texts: DataFrame, met: DataFrame) -> DataFrame:
    """Deal texts (``key``, ``shingles``) that met to blocks that one task can compare.

    Texts connected by meetings are a group.  A small group is one block.  A larger one is cut into
    sides, with texts that met next to each other, and two sides form a block only if a text of
    one met a text of the other.
    """
    group = connected_components(met.select("a", "b")).withColumnsRenamed({"node": "key", "component": "group"})
    nest = met.where("a <> b").groupBy(F.col("a").alias("key")).agg(F.min("b").alias("nest"))
    load = F.greatest("shingles", F.lit(BLOCK_WORDS // BLOCK_TEXTS)).cast("long")
    sized = stored(
        group.join(texts, "key").join(nest, "key", "left")
        .select("key", "group", F.least("key", F.coalesce("nest", "key")).alias("nest"), load.alias("load")),
        "candidates",
    )
    nests = sized.groupBy("group", "nest").agg(F.sum("load").alias("size"))
    in_group = Window.partitionBy("group")
    before = F.sum("size").over(in_group.orderBy("nest").rowsBetween(Window.unboundedPreceding, -1))
    large = sized.groupBy("group").agg(F.sum("load").alias("all")).where(F.col("all") > BLOCK_WORDS).select("group")
    placed = nests.join(large, "group").withColumn("before", F.coalesce(before, F.lit(0)))
    side = F.floor((F.col("before") + F.pmod(F.xxhash64("key"), "size")) / BLOCK_WORDS)
    sides = stored(
        sized.join(placed, ["group", "nest"], "left").select("key", "group", F.coalesce(side, F.lit(0)).alias("side"), "size"),
        "sides",
    )

    cut = sides.where("size IS NOT NULL").select(F.col("key").alias("a"), "group", "side")
    members = met.unionAll(met.select(F.col("b").alias("a"), "b", "tree")).join(cut, "a")
    around = members.groupBy("tree", "b", "group").agg(F.collect_set("side").alias("sides")).where(F.size("sides") > 1)
    pairs = (
        around.select("group", "sides", F.explode("sides").alias("side"))
        .select("group", "side", F.explode("sides").alias("other")).where("side <> other").distinct()
    )
    both = pairs.groupBy("group", "side").agg(F.collect_list("other").alias("others"))
    own = F.array("side")
    return sides.join(both, ["group", "side"], "left").select(
        "key", "group", "side", F.explode(F.concat(own, F.coalesce("others", F.array().cast("array<long>")))).alias("other")
    ).select(
        "key", "side", (F.col("side") == F.col("other")).alias("within"),
        F.xxhash64("group", F.least("side", "other"), F.greatest("side", "other")).alias("block"),
    )


def similar_pairs(hashes: np.ndarray, made: np.ndarray, threshold: float) -> np.ndarray:
    """Which texts reach the threshold, as a square of booleans."""
    n = len(made)
    owner = np.repeat(np.arange(n), made)
    code = np.unique(hashes, return_inverse=True)[1]
    placed = np.unique(code * n + owner)  # a shingle counts once for each text
    code, owner = placed // n, placed % n
    size = np.bincount(owner, minlength=n)
    common = np.bincount(code) > 1
    number = np.cumsum(common) - 1
    owner, code = owner[common[code]], number[code[common[code]]]
    both = np.zeros((n, n), np.float32)
    width = 2048
    edges = np.searchsorted(code, np.arange(0, common.sum() + width, width))
    for i, (a, b) in enumerate(zip(edges, edges[1:])):
        has = np.zeros((n, width), np.float32)
        has[owner[a:b], code[a:b] - i * width] = 1
        both += has @ has.T
    near = both * (1 + threshold) >= threshold * (size[:, None] + size) - 1e-3
    np.fill_diagonal(near, False)
    return near


def _compare(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links of each text within a block, or between a pair of blocks, and the smallest text it is connected to."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.group_by(["key", "side", "within", "said"]).aggregate([])  # repeated rows are one text
        said = rows.column("said").combine_chunks()
        key, side = rows.column("key").to_numpy(), rows.column("side").to_numpy()
        near = similar_pairs(*shingle_hashes(said, SHINGLE_WORDS), threshold)
        if not rows.column("within")[0].as_py():
            near &= side[:, None] != side
        root, before = key, None
        while before is None or (root != before).any():
            before = root
            root = np.minimum(root, np.where(near, root, np.iinfo(np.int64).max).min(axis=1))
        found = near.sum(axis=1)
        keep = found > 0
        return pa.RecordBatch.from_arrays(
            [pa.array(key[keep]), pa.array(root[keep]), pa.array(found[keep], pa.int64())], names=["a", "b", "links"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            block = batch.column("block").to_numpy()
            cuts = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1), len(block)]
            for a, b in zip(cuts, cuts[1:]):
                if held and held[-1].column("block")[0].as_py() != block[a]:
                    yield links(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(a, b - a))
        if held:
            yield links(pa.Table.from_batches(held))

    return run


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """``key``, ``class_id`` and ``n_links`` of every row with a key.

    Two texts are linked if the Jaccard similarity of their sets of five-word shingles is at least
    ``threshold``.  ``class_id`` is the smallest key that a document is connected to by links, and
    ``n_links`` counts the different texts linked to it; copies that differ in case, punctuation or
    white space at most are one text.  Shorter texts have one shingle of all their words.  A text
    without words, or null, is linked to nothing.  Rows that repeat a key are one document.

    ``key`` is a whole number.  Groups of any size are compared in pairs of bounded blocks.
    """
    said = F.coalesce(plain(F.col(text)), F.lit(""))
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), said.alias("said"))
    signed = stored(
        rows.withColumn("content", F.unhex(F.md5("said"))).mapInArrow(
            _sign, "key long, content binary, shingles long, labels array<binary>"
        ),
        "signatures",
    )
    texts = signed.where("shingles > 0").groupBy("content").agg(F.min("key").alias("text"))
    copies = stored(signed.where("shingles > 0").select("key", "content").join(texts, "content").select("key", "text"), "copies")
    distinct = signed.join(texts.select(F.col("text").alias("key")).distinct(), "key", "left_semi")

    met = stored(_meetings(distinct.select("key", F.explode("labels").alias("label")), threshold), "met")
    dealt = _blocks(distinct.groupBy("key").agg(F.max("shingles").alias("shingles")), met)
    compared = stored(
        rows.join(dealt.hint("merge"), "key")  # candidates grow with the corpus, so they are never broadcast
        .repartition("block").sortWithinPartitions("block")
        .mapInArrow(_compare(threshold), "a long, b long, links long"),
        "links",
    )
    classes = connected_components(compared.select("a", "b"))
    linked = compared.groupBy(F.col("a").alias("text")).agg(F.sum("links").alias("n_links"))
    classed = linked.join(classes.select(F.col("node").alias("text"), "component"), "text")
    return (
        rows.select("key").distinct()
        .join(copies.groupBy("key").agg(F.min("text").alias("text")), "key", "left")
        .join(classed, "text", "left")
        .select(
            F.col("key").alias(key),
            F.coalesce("component", "text", "key").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each class, that with the smallest key, and all rows without a key."""
    rest = near_duplicates(docs, key, text).where(F.col("class_id") != F.col(key)).select(key)
    unique = docs.join(rest, key, "left_anti")
    return unique.where(F.col(key).isNotNull()).dropDuplicates([key, text]).unionAll(docs.where(F.col(key).isNull()))
