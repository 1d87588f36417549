"""Pack document pieces into training sequences with best-two-fit (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so bin packing runs on the length histogram, which has
at most one entry per possible length regardless of corpus size. The resulting plan gives the number
of sequences that use each layout. Pieces are then numbered within each length, salted into buckets
(lanes) to avoid skew on common lengths, and each number maps to a slot in the plan. The result
matches a single global best-two-fit run, with no packing efficiency lost at partition boundaries.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimtrail.llm.frames import materialize_table, unwrap_rows, wrapped
from claimtrail.llm.tokenising import SEQUENCE_TOKENS

LANES = 4_096


def pack_pieces(
    pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS, num_lanes: int = LANES
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, both contiguous from 0.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `max_tokens`, as returned by
    `token_pieces`; any other length raises ValueError. Every row gets its own slot, including
    duplicates and rows with null ids. Ties are broken by a hash of the id, so the result does not
    depend on partitioning.
    """
    salt = F.pmod(F.xxhash64("row.doc_id", "row.piece"), F.lit(num_lanes))
    salted = materialize_table(
        wrapped(pieces).select("row", "row.length", salt.alias("lane"))
    )
    lane_counts = salted.groupBy("length", "lane").count()

    histogram = np.zeros(max_tokens + 1, np.int64)
    length_bin = F.when(
        F.col("length").between(1, max_tokens), F.col("length")
    ).otherwise(0)
    for length, count in salted.groupBy(length_bin).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length from 1 to {max_tokens}."
        )

    length_window = Window.partitionBy("length").orderBy("lane")
    lane_offset = F.sum("count").over(length_window) - F.col("count")
    lane_window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.piece"
    )
    numbered = salted.join(
        lane_counts.withColumn("before", lane_offset), ["length", "lane"]
    ).withColumn("number", F.col("before") + F.row_number().over(lane_window) - 1)

    columns = [
        "length",
        "first_number",
        "pieces",
        "first_sequence",
        "per_sequence",
        "first_offset",
    ]
    plan_pdf = pd.DataFrame(_iter_placements(histogram), columns=columns, dtype="int64")
    plan = pieces.sparkSession.createDataFrame(
        plan_pdf, ", ".join(f"{name} long" for name in columns)
    )
    slot = F.col("number") - F.col("first_number")
    return unwrap_rows(
        numbered.join(F.broadcast(plan), "length").where(
            (slot >= 0) & (slot < F.col("pieces"))
        ),
        sequence_id=F.col("first_sequence")
        + F.call_function("div", slot, F.col("per_sequence")),
        offset=F.col("first_offset") + slot % F.col("per_sequence") * F.col("length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with its concatenated token `ids` and ordered `pieces`."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    empty_bytes = F.lit(b"")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("members"))
        .select(
            "sequence_id",
            F.aggregate(
                "members.ids", empty_bytes, lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.transform("members", lambda piece: piece.dropFields("ids")).alias(
                "pieces"
            ),
        )
    )


def best_two_fit(histogram: np.ndarray) -> Iterator[tuple[Counter, int]]:
    """Yield (layout, repeat count) pairs that pack `histogram[n]` pieces of each length `n`.

    Each sequence has a capacity of `len(histogram) - 1` tokens and is filled greedily with the
    longest pieces that fit. Its shortest piece is then swapped for the best-fitting pair of
    remaining pieces, if their combined length is greater. A layout is repeated until one of its
    lengths is exhausted, so the number of layouts depends on the sequence length rather than the
    number of pieces.
    """
    remaining = histogram.copy()
    while remaining.any():
        layout, available, free_space = Counter(), remaining.copy(), len(histogram) - 1
        while len(candidates := np.flatnonzero(available[: free_space + 1])):
            shortest = int(candidates[-1])
            layout[shortest] = min(int(available[shortest]), free_space // shortest)
            available[shortest] -= layout[shortest]
            free_space -= shortest * layout[shortest]
        swapped_out = Counter()
        if (
            free_space
            and sum(pair := _best_pair(available, free_space + shortest)) > shortest
        ):
            swapped_out[shortest] = 1
            layout = layout - swapped_out + Counter(pair)
        repeats = min(
            (int(remaining[n]) - swapped_out[n]) // count for n, count in layout.items()
        )
        for length, count in layout.items():
            remaining[length] -= repeats * count
        yield layout, repeats


def _best_pair(histogram: np.ndarray, capacity: int) -> tuple[int, ...]:
    """Return the pair of lengths that best fills `capacity`, preferring the most even on ties."""
    lengths = np.flatnonzero(histogram[:capacity])
    shorter = lengths[2 * lengths <= capacity]
    longer = lengths[np.searchsorted(lengths, capacity - shorter, "right") - 1]
    sums = np.where((longer > shorter) | (histogram[shorter] > 1), shorter + longer, 0)
    if not sums.any():
        return ()
    best_idx = np.flatnonzero(sums == sums.max())[-1]
    return int(longer[best_idx]), int(shorter[best_idx])


def _iter_placements(histogram: np.ndarray) -> Iterator[tuple[int, ...]]:
    """Yield one plan row per layout and length, mapping a range of piece numbers to slots."""
    assigned, sequence_id = Counter(), 0
    for layout, repeats in best_two_fit(histogram):
        offset = 0
        for length, count in sorted(layout.items(), reverse=True):
            yield length, assigned[length], repeats * count, sequence_id, count, offset
            assigned[length] += repeats * count
            offset += length * count
        sequence_id += repeats
