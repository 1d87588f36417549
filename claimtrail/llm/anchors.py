"""Select anchors (winnowing fingerprints) for matching duplicate passages across a corpus.

A window is a fixed number of consecutive units (words or bytes), and a seed is a short n-gram
within it. A window's anchor is its leftmost seed with the minimum hash (Schleimer et al., SIGMOD
2003). Identical windows select the same seed at the same offset, so a window can only be a
duplicate if its seed was selected more than once. Adjacent windows usually share an anchor, so
there are far fewer anchors than windows.

Hashes are only used for candidate generation; collisions add work but do not affect the results.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from claimtrail.llm.chunks import TextUnits, chunk_slices, concat_ranges, run_start_mask
from claimtrail.llm.frames import briefly_stored, materialize_table
from claimtrail.operators.joins import count_rows_per_key, salted_lookup
from claimtrail.operators.rows import union_by_name

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)
_FRAGMENTS_PER_BATCH = 20_000


def filter_repeated_seeds(df: DataFrame) -> DataFrame:
    """Filter a materialized table to rows with a duplicate `seed`, adding that seed's `count`."""
    seed_counts = materialize_table(
        count_rows_per_key(df, ["seed"]).filter(F.col("count") > 1)
    )
    return salted_lookup(df, seed_counts, ["seed"], "inner", sizes=seed_counts)


@dataclass(frozen=True)
class Winnowing:
    """Selects anchors of `seed_length` units in windows of `window` units, tokenized by `split`."""

    split: Callable[[pa.Array], TextUnits]
    window: int
    seed_length: int

    def __post_init__(self):
        if not 1 <= self.seed_length <= self.window:
            raise ValueError(
                "A seed needs at least one unit and must fit into a window."
            )

    def shared_anchors(self, texts: DataFrame) -> DataFrame:
        """Return the materialized anchors of `texts` (`doc`, `text`) whose `seed` has `count` > 1.

        The seed is at `position` in `doc` and anchors the windows starting from `first` to `last`.
        Periodic text yields one anchor per period, so consecutive duplicates of an anchor are
        collapsed into one row with a null seed. Its windows equal those starting from `position`.
        """
        key_type = texts.schema["doc"].dataType.simpleString()
        schema = f"doc {key_type}, seed long, position int, first int, last int"
        with briefly_stored(
            texts.select("doc", "text").mapInArrow(self._anchors, schema)
        ) as anchors:
            periodic_runs = anchors.filter(F.isnull("seed"))
            return materialize_table(
                union_by_name(
                    filter_repeated_seeds(anchors.filter(F.isnotnull("seed"))),
                    periodic_runs,
                )
            )

    def with_fragments(self, anchors: DataFrame, texts: DataFrame) -> DataFrame:
        """Return distinct anchors with a non-null seed, and their windows' bytes as `fragment`."""
        anchors, anchor_schema = (
            anchors.filter(F.isnotnull("seed")),
            anchors.drop("doc").schema,
        )
        anchors_by_doc = anchors.groupBy("doc").agg(
            F.collect_set(F.struct(*anchor_schema.names)).alias("wanted")
        )
        texts_with_anchors = (
            texts.select("doc", "text")
            .dropDuplicates(["doc"])
            .join(anchors_by_doc, "doc")
        )
        fields = [
            anchors.schema["doc"],
            *anchor_schema,
            StructField("fragment", BinaryType()),
        ]
        return texts_with_anchors.mapInArrow(self._fragments, StructType(fields))

    def _anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            units = self.split(chunk["text"])
            starts = concat_ranges(
                units.bounds[:-1], np.maximum(units.counts - self.window + 1, 0)
            )
            if not len(starts):
                continue
            seeds = _seed_hashes(units, self.seed_length)
            min_positions = _leftmost_minima(seeds, self.window - self.seed_length + 1)[
                starts
            ]
            is_run_start = run_start_mask(min_positions)
            positions = min_positions[is_run_start]
            first_starts = starts[is_run_start]
            last_starts = starts[np.roll(is_run_start, -1)]

            is_duplicate = self._echoes(
                units, seeds[positions], first_starts, last_starts
            )
            keep_mask = ~(is_duplicate & np.roll(is_duplicate, 1))
            positions = np.where(is_duplicate, np.roll(first_starts, 1), positions)[
                keep_mask
            ]
            row_indices = np.searchsorted(units.bounds, positions, "right") - 1
            text_starts = units.bounds[row_indices]
            yield pa.record_batch(
                {
                    "doc": chunk["doc"].take(row_indices),
                    "seed": pa.array(
                        seeds[positions].view(np.int64), mask=is_duplicate[keep_mask]
                    ),
                    "position": (positions - text_starts).astype(np.int32),
                    "first": (first_starts[keep_mask] - text_starts).astype(np.int32),
                    "last": (last_starts[np.roll(keep_mask, -1)] - text_starts).astype(
                        np.int32
                    ),
                }
            )

    def _echoes(
        self,
        units: TextUnits,
        seeds: np.ndarray,
        first_starts: np.ndarray,
        last_starts: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of anchors covering the same bytes as the previous anchor in their text."""
        data = units.data.tobytes()
        starts = units.offsets[first_starts].tolist()
        ends = units.offsets[last_starts + self.window].tolist()
        is_same_text = ~run_start_mask(
            np.searchsorted(units.bounds, first_starts, "right")
        )
        is_duplicate = is_same_text & ~run_start_mask(seeds)
        candidates = np.flatnonzero(is_duplicate).tolist()
        is_duplicate[candidates] = [
            data[starts[i] : ends[i]] == data[starts[i - 1] : ends[i - 1]]
            for i in candidates
        ]
        return is_duplicate

    def _fragments(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            units = self.split(chunk["text"])
            data = units.data.tobytes()
            all_anchors = chunk["wanted"].flatten()
            all_row_indices = chunk["wanted"].value_parent_indices().to_numpy()
            for offset in range(0, len(all_anchors), _FRAGMENTS_PER_BATCH):
                batch_slice = slice(offset, offset + _FRAGMENTS_PER_BATCH)
                anchors = pa.RecordBatch.from_struct_array(all_anchors[batch_slice])
                row_indices = all_row_indices[batch_slice]
                text_starts = units.bounds[row_indices]
                starts = units.offsets[
                    text_starts + anchors["first"].to_numpy()
                ].tolist()
                ends = units.offsets[
                    text_starts + anchors["last"].to_numpy() + self.window
                ].tolist()
                fragments = pa.array(
                    [data[start:end] for start, end in zip(starts, ends)]
                )
                anchors_with_doc = anchors.add_column(
                    0, "doc", chunk["doc"].take(row_indices)
                )
                yield anchors_with_doc.append_column("fragment", fragments)


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in chunk_slices(batch["text"])
    )


def _seed_hashes(units: TextUnits, length: int) -> np.ndarray:
    """Compute a polynomial rolling hash of every n-gram of `length` units."""
    size = len(units.data)
    prefix_sums = np.zeros(size + 1, np.uint64)
    np.cumsum(
        np.full(size, _HASH_BASE, np.uint64).cumprod() * units.data, out=prefix_sums[1:]
    )
    prefix_sums = prefix_sums[units.offsets]
    inverse_powers = np.full(size, _INVERSE_HASH_BASE, np.uint64).cumprod()[
        units.offsets[:-length]
    ]
    hashes = (prefix_sums[length:] - prefix_sums[:-length]) * inverse_powers
    return (hashes ^ (hashes >> 29)) * np.uint64(_HASH_BASE)


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of `width` hashes.

    Only the top 32 bits of each hash are compared.
    """
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima.astype(np.uint32)
