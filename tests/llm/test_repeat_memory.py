"""Memory of the search for repeated strings, which bounds what a task can compare."""

from __future__ import annotations

import tracemalloc

import numpy as np

from factorlens.llm.repeated_bytes import repeated_starts


def test_search_takes_few_bytes_a_symbol():
    rng = np.random.default_rng(2)
    symbols = rng.integers(1, 27, 1 << 20).astype(np.uint8)
    symbols[700_000:701_000] = symbols[1000:2000]
    symbols[-1] = 0  # ends the text
    tracemalloc.start()
    found = repeated_starts(symbols, 400)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.flatnonzero(found).tolist() == [*range(1000, 1601), *range(700_000, 700_601)]
    assert peak < 70 * len(symbols)
