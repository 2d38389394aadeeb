"""Spelling variants: words that one letter sets apart, found in a trie of letter counts.

A word's place in the trie is its length, then how often it has each letter, one level for each
letter.  Two words that one inserted, deleted or replaced letter sets apart have the same counts but
for one surplus and one deficit at most.  So a depth-first search for the words near a given one
goes from each node to the child with the same count, or spends its one surplus or its one deficit
on a child whose count is one higher or lower.  The words at the leaves that it reaches are
compared letter by letter.

The top levels deal the trie to tasks: a word goes to its own subtree to be found there, and to each
subtree that its search enters, together with what is left to spend.  A larger vocabulary is cut
further down, which keeps subtrees small.  In a task all searches of a subtree descend together.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlens.llm.storage import stored

MIN_LETTERS = 5
MIN_COUNT = 3
#: A word's form is used at least so many times as often as the word.
DOMINANCE = 2
#: Levels of the trie, common letters first; all other letters share one more level.
LETTERS = "etaoinshrdlcumwfgypbvkjxqz"
#: Letters that may decide which task a word goes to, and the words that one of their subtrees should hold.
CUTS = [2, 3, 4, 6, 8, 12, len(LETTERS)]
SUBTREE_WORDS = 20_000
#: Nodes with fewer pairs of searches and words are compared at once instead of being descended.
LEAF_PAIRS = 8192
_SEARCHES = 50_000
_HELD_WORDS = 500_000
#: Runs of Latin letters in the UTF-8 bytes of a text in lower case.
_RUNS = re.compile(rb"(?:[a-zA-Z]+|\xc3[\x80-\xbf])+")

Batches = Iterator[pa.RecordBatch]


def _count(batches: Batches) -> Batches:
    counts: Counter[bytes] = Counter()

    def held() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64())],
            names=["word", "n"],
        )

    for batch in batches:
        for text in batch.column(0):
            # On bytes, lower() changes A to Z only.
            counts.update(_RUNS.findall(text.as_py().encode().lower()))
            if len(counts) > _HELD_WORDS:
                yield held()
                counts.clear()
    yield held()


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts.

    A word is a maximal run of the letters A to Z and U+00C0 to U+00FF, of which A to Z are
    lower-cased.  A null text has no words.
    """
    texts = docs.where(F.col(text).isNotNull()).select(text)
    return texts.mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _codes(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)


def _levels(codes: np.ndarray) -> np.ndarray:
    """The level of each letter."""
    level = np.full(128, len(LETTERS))
    level[_codes([LETTERS])] = np.arange(len(LETTERS))
    return level[np.minimum(codes, 127)]


def _rank(codes: np.ndarray) -> np.ndarray:
    """An order of letters that follows their levels."""
    return (_levels(codes) << 21) + codes


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each word has the letter of each level."""
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    width = len(LETTERS) + 1
    placed = owner * width + _levels(_codes(words))
    return np.bincount(placed, minlength=len(words) * width).reshape(-1, width)


def _steps(depth: int) -> list[tuple[int, int | None, int | None]]:
    """The ways of a search through the first levels: letters more than the word has, level of the surplus, of the deficit.

    Of two words of one length, the one that has its surplus at the lower level searches for the other.
    """
    levels = range(depth)
    longer = [(1, None, None), *((1, i, None) for i in levels)]
    return [*longer, (0, None, None), *((0, i, None) for i in levels), *((0, i, j) for i, j in combinations(levels, 2))]


def _weights() -> np.ndarray:
    return np.random.default_rng(1).integers(1, 2**62, len(LETTERS) + 1)


def _subtree_sizes(batches: Batches) -> Batches:
    """Subtrees of each word for every number of levels in CUTS."""
    weights = _weights()
    for batch in batches:
        words = batch.column("word").to_pylist()
        counts = letter_counts(words)
        cells = np.stack([counts[:, :cut] @ weights[:cut] for cut in CUTS])
        lengths = np.array([len(w) for w in words], np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.array(CUTS, np.int32), len(words))),
                pa.array(np.tile(lengths, len(CUTS))),
                pa.array(cells.ravel()),
            ],
            names=["cut", "length", "subtree"],
        )


def _deal(depth: int) -> Callable[[Batches], Batches]:
    """Every word in its own subtree and, as a search, in each subtree where words near it can be."""
    weights = _weights()

    def run(batches: Batches) -> Batches:
        for batch in batches:
            words = batch.column("word").to_pylist()
            counts = letter_counts(words)
            lengths = np.array([len(w) for w in words], np.int32)
            own = counts[:, :depth] @ weights[:depth]

            def rows(at, more, subtree, searches, surplus, deficit):
                flags = [pa.array(np.full(len(at), flag)) for flag in (searches, surplus, deficit)]
                chosen = batch.take(pa.array(at))
                return pa.RecordBatch.from_arrays(
                    [pa.array(lengths[at] + np.int32(more)), pa.array(subtree), *flags, *chosen.columns],
                    names=["length", "subtree", "searches", "surplus", "deficit", "word", "n"],
                )

            everyone = np.arange(len(words))
            yield rows(everyone, 0, own, False, False, False)
            for more, i, j in _steps(depth):
                at = everyone if j is None else np.flatnonzero(counts[:, j])
                subtree = own[at] + (0 if i is None else weights[i]) - (0 if j is None else weights[j])
                yield rows(at, more, subtree, True, i is None, not more and j is None)

    return run


def one_letter_apart(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether each row of ``others``, as long as its row of ``words`` or one letter longer, is one edit away."""
    size = words.shape[1]
    differs = words != others[:, :size]
    if others.shape[1] == size:
        return differs.sum(axis=1) == 1
    before = np.logical_and.accumulate(~differs, axis=1)
    return (before | (words == others[:, 1:])).all(axis=1)


class _Subtree:
    """The words of one subtree, sorted by their letter counts, so that every node is a range of them."""

    def __init__(self, words: list[str], depth: int):
        counts = letter_counts(words)
        order = np.lexsort(counts.T[::-1])
        self.counts = counts[order]
        self.order = order
        self.codes = _codes(words).reshape(len(words), -1)[order]
        self.depth = depth

    def search(self, words: list[str], surplus: np.ndarray, deficit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a given word and a word of the subtree that are one letter apart, by their numbers."""
        counts = letter_counts(words)
        codes = _codes(words).reshape(len(words), -1)
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def compare(low: int, high: int, who: np.ndarray) -> None:
            rows = max(1, LEAF_PAIRS // (high - low))
            for at in range(0, len(who), rows):
                one = np.repeat(who[at : at + rows], high - low)
                other = np.tile(np.arange(low, high), len(who[at : at + rows]))
                near = one_letter_apart(codes[one], self.codes[other])
                one, other = one[near], other[near]
                if codes.shape[1] == self.codes.shape[1] and len(one):
                    # Both words may search for each other here; the one with the later letter finds the pair.
                    at_letter = np.arange(len(one)), (codes[one] != self.codes[other]).argmax(axis=1)
                    first = _rank(self.codes[other][at_letter]) < _rank(codes[one][at_letter])
                    one, other = one[first], other[first]
                found.append((one, self.order[other]))

        def descend(level: int, low: int, high: int, who: np.ndarray, surplus: np.ndarray, deficit: np.ndarray) -> None:
            if level == counts.shape[1] or (high - low) * len(who) <= LEAF_PAIRS:
                return compare(low, high, who)
            here = self.counts[low:high, level]
            cuts = [0, *(np.flatnonzero(here[1:] != here[:-1]) + 1), high - low]
            wanted = counts[who, level]
            for a, b in zip(cuts, cuts[1:]):
                more = here[a] - wanted
                go = (more == 0) | ((more == 1) & surplus) | ((more == -1) & deficit & ~surplus)
                if go.any():
                    left = surplus[go] & (more[go] != 1), deficit[go] & (more[go] != -1)
                    descend(level + 1, low + a, low + b, who[go], *left)

        descend(self.depth, 0, len(self.codes), np.arange(len(words)), surplus, deficit)
        return tuple(np.concatenate(side) for side in zip(*found)) if found else (np.zeros(0, int),) * 2


def _search(depth: int) -> Callable[[Batches], Batches]:
    """Pairs of near words, each in both directions.  Rows come sorted by subtree, its own words first."""

    def pairs(held: pa.RecordBatch, tree: _Subtree, rows: pa.RecordBatch) -> pa.RecordBatch:
        flags = [rows.column(c).to_numpy(zero_copy_only=False) for c in ("surplus", "deficit")]
        one, other = tree.search(rows.column("word").to_pylist(), *flags)
        a, b = rows.select(["word", "n"]).take(pa.array(one)), held.select(["word", "n"]).take(pa.array(other))
        both = [pa.concat_arrays([x, y]) for x, y in ((a["word"], b["word"]), (b["word"], a["word"]), (b["n"], a["n"]))]
        return pa.RecordBatch.from_arrays(both, names=["word", "near", "near_n"])

    def run(batches: Batches) -> Batches:
        place, held, tree = None, [], None
        for batch in batches:
            length, subtree = batch.column("length").to_numpy(), batch.column("subtree").to_numpy()
            searches = batch.column("searches").to_numpy(zero_copy_only=False)
            letters = pa.compute.utf8_length(batch.column("word")).to_numpy()
            changes = np.zeros(batch.num_rows - 1, bool)
            for column in (length, subtree, searches, letters):
                changes |= column[1:] != column[:-1]
            cuts = [0, *(np.flatnonzero(changes) + 1), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                if place != (length[a], subtree[a]):
                    place, held, tree = (length[a], subtree[a]), [], None
                if not searches[a]:
                    held.append(batch.slice(a, b - a))
                elif held:
                    if tree is None:
                        own = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                        tree = _Subtree(own.column("word").to_pylist(), depth)
                    for at in range(a, b, _SEARCHES):
                        yield pairs(own, tree, batch.slice(at, min(_SEARCHES, b - at)))

    return run


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of ``words`` (``word``, ``n``) that one letter sets apart."""
    subtrees = words.mapInArrow(_subtree_sizes, "cut int, length int, subtree long")
    sizes = subtrees.groupBy("cut", "length", "subtree").count().groupBy("cut").agg(F.max("count").alias("largest"))
    depth = min((r.cut for r in sizes.collect() if r.largest <= SUBTREE_WORDS), default=CUTS[-1])
    dealt = words.select("word", "n").mapInArrow(
        _deal(depth), "length int, subtree long, searches boolean, surplus boolean, deficit boolean, word string, n long"
    )
    return (
        dealt.repartition("length", "subtree")
        .sortWithinPartitions("length", "subtree", "searches", F.length("word"))
        .mapInArrow(_search(depth), "word string, near string, near_n long")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that its forms lead to.

    A form is at least twice as common as its word, so there are no circles, and each round doubles
    the steps taken.
    """
    now = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(now.join(further, "root", "left"), "roots")
        if joined.where("next IS NOT NULL").isEmpty():
            return now
        now = joined.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every word of the texts with its count and the more common word that it may be a variant of.

    Words have at least 5 letters and 3 occurrences; see :func:`count_words`.  ``n_near`` counts the
    words that one inserted, deleted or replaced letter sets apart.  ``form`` is the most common of them (the first in
    code-point order of several) if it is at least twice as common as the word, ``form_n`` its
    count, and ``root`` the word that the forms lead to, or the word itself.  Texts that are null, empty or
    repeated need no special care: every occurrence counts.  Without words the result is empty.
    """
    counted = count_words(docs, text).where((F.length("word") >= MIN_LETTERS) & (F.col("n") >= MIN_COUNT))
    words = stored(counted, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    common = -F.col("best.less") >= DOMINANCE * F.col("n")
    formed = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(common, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
