"""Vector best-fit packing of tokenized documents into training sequences.

Documents are cut into pieces of at most one sequence.  Pieces are dealt at random
to groups of bounded size, and each group fills its own sequences: pieces by falling
length, each into the open sequence that fits it best in three capacities at once:
tokens, documents and attention cost (the sum of squared piece lengths).
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlens.llm.storage import stored
from factorlens.llm.tokenizing import TokenizerFile, load_encoder

#: Pieces packed together; each group leaves about one sequence partly filled.
GROUP_PIECES = 20_000


class Capacity(NamedTuple):
    """What one sequence holds, and the weight of each capacity in the choice."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048**2
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


def _cut(file: TokenizerFile, size: int, end: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(file)
        for batch in batches:
            rows: list[tuple[int | None, int, int, int, int]] = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode([text.as_py() or ""])[0], end).astype("<u4")
                first = len(ids) % size or size
                cuts = [0, *range(first, len(ids) + 1, size)]
                rows += [
                    (key, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))
                ]
            yield pa.RecordBatch.from_pandas(
                pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids_crc32"]),
                schema=pa.schema(
                    [
                        ("key", batch.schema.field(0).type),
                        ("piece", pa.int32()),
                        ("start", pa.int64()),
                        ("length", pa.int64()),
                        ("ids_crc32", pa.int64()),
                    ]
                ),
                preserve_index=False,
            )

    return run


def tokenized_pieces(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    key: str = "doc_id",
    text: str = "text",
    size: int = 2048,
    end: int = 0,
) -> DataFrame:
    """One row for each piece of each document: key, piece, start, length, ids_crc32.

    A document's ids are followed by ``end``.  A longer document is cut into pieces of
    ``size`` tokens, of which the first may be shorter.  A null text counts as empty and
    gives one piece that holds ``end`` alone.
    """
    kind = docs.schema[key].dataType.simpleString()
    pieces = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        _cut(tokenizer, size, end), f"key {kind}, piece int, start long, length long, ids_crc32 long"
    )
    return pieces.withColumnRenamed("key", key)


def best_fit(lengths: np.ndarray, capacity: Capacity, choice: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, given by falling length.

    ``norm`` picks the open sequence whose weighted residual capacities are smallest after the
    piece is in; ``dot`` the one whose residual capacities point most in the piece's direction.
    """
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.asarray(capacity.weights) / full**2
    free = np.empty((3, len(lengths)))  # residual capacities of the open sequences
    number = np.empty(len(lengths), int)
    opened = made = 0
    at, offset = np.empty(len(lengths), int), np.empty(len(lengths), int)
    for i, length in enumerate(lengths):
        need = np.array([length, 1.0, float(length) ** 2])
        now = free[:, :opened]
        fits = np.flatnonzero((now >= need[:, None]).all(axis=0))
        if len(fits):
            left = now[:, fits]
            if choice == "dot":
                best = fits[np.argmax((weights * need) @ left)]
            else:
                best = fits[np.argmin(weights @ (left - need[:, None]) ** 2)]
        else:
            best, number[opened], free[:, opened] = opened, made, full
            opened, made = opened + 1, made + 1
        at[i], offset[i] = number[best], capacity.tokens - free[0, best]
        free[:, best] -= need
        if free[:, best].min() < 1:  # nothing fits any more
            opened -= 1
            free[:, best], number[best] = free[:, opened], number[opened]
    return at, offset


def pack_sequences(
    pieces: DataFrame, capacity: Capacity = Capacity(), choice: str = "norm", group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each.

    Pieces need a ``length`` between 1 and the capacities.  Equal rows are packed one by one.
    Numbers of sequences are unique but have gaps.
    """
    whole = F.col("length") == capacity.tokens
    table = stored(
        pieces.withColumn("_deal", F.xxhash64(*pieces.columns)), "packing-pieces"
    )
    groups = -(-table.where(~whole).count() // group_pieces) or 1

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "_deal"], ascending=[False, True], kind="stable")
        at, offset = best_fit(group["length"].to_numpy(), capacity, choice)
        return group.assign(sequence_id=(group["_group"].to_numpy() << 32) + at, offset=offset).drop(
            columns=["_deal", "_group"]
        )

    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id long, offset long"
    packed = (
        table.where(~whole)
        .withColumn("_group", F.pmod("_deal", F.lit(groups)))
        .groupBy("_group")
        .applyInPandas(pack, schema)
    )
    alone = table.where(whole).select(
        *pieces.columns,
        (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    return packed.unionByName(alone)
