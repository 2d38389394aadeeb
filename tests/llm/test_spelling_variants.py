"""Spelling variants against all pairs of words, in texts made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from factorlens.llm import spelling_variants as sv


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts: list[str | None]) -> set[tuple]:
    fold = lambda w: re.sub("[A-Z]", lambda m: m.group().lower(), w)
    counts = Counter(fold(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 2 * words[w]:
            form[w] = best
    out = set()
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n, len(near[w]), words.get(form.get(w))))
    return out


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    stems = ["".join(rng.choices("aeinrsté", k=rng.randint(5, 8))) for _ in range(60)]
    words = []
    for stem in stems:
        for _ in range(rng.randint(1, 40)):
            at = rng.randrange(len(stem))
            edited = stem[:at] + rng.choice(["", "e", "a", "z", stem[at] * 2]) + stem[at + 1 :]
            words += [rng.choice([stem, stem, edited])] * rng.randint(1, 3)
    words += ["chain"] * 13 + ["chains"] * 6 + ["chainse"] * 3  # forms that lead on to another form
    words += ["Straße", "STRAßE", "straße", "Éclair", "éclair", "éclair", "éclair"] * 3
    rng.shuffle(words)
    return [None, "", " ,. 12 ", *(" ".join(words[i : i + 50]) for i in range(0, len(words), 50)), "x" * 300_000]


def test_variants_equal_all_pairs(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t,) for t in texts], "text string").selectExpr("text", "1 AS word", "2 AS n")
    want = plain_variants(texts)
    assert {tuple(r) for r in sv.spelling_variants(docs).collect()} == want
    assert sum(form is not None for _, form, *_ in want) > 20 and any(form not in (None, root) for _, form, root, *_ in want)
    # Small subtrees and leaves: the trie is cut at its last level and searched to its end.
    monkeypatch.setattr(sv, "SUBTREE_WORDS", 1)
    assert {tuple(r) for r in sv.spelling_variants(docs).collect()} == want


def test_a_search_down_to_single_words_finds_every_pair_once(monkeypatch):
    monkeypatch.setattr(sv, "LEAF_PAIRS", 1)
    rng = random.Random(2)
    words = sorted({"".join(rng.choices("abéü", k=5)) for _ in range(400)})
    others = sorted({"".join(rng.choices("abéü", k=6)) for _ in range(400)})
    for inside in (words, others):
        tree = sv._Subtree(inside, 0)
        one, other = tree.search(words, np.full(len(words), True), np.full(len(words), inside is words))
        found = [frozenset((words[a], inside[b])) for a, b in zip(one, other)]
        assert len(found) == len(set(found))
        assert set(found) == {frozenset((a, b)) for a in words for b in inside if one_edit(a, b)}


def test_no_words(spark):
    for rows in ([], [(None,), ("a b c",)]):
        assert sv.spelling_variants(spark.createDataFrame(rows, "text string")).count() == 0
