"""Process a task's texts in chunks of bounded size, as flat arrays of bytes, words and ranges."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
SPACE = 0x20
WHITE_SPACE = b" \t\n\v\f\r"


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that group consecutive texts starting within `chunk_bytes` of each other."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        run_start_mask(offsets_of(sizes)[:-1] // chunk_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def chunked_udf(
    function: Callable[..., pa.Array], result_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls `function` once per chunk. The text column must come first."""

    def by_chunk(*columns: pa.Array) -> pa.Array:
        slices = chunk_slices(columns[0], chunk_bytes)
        return pa.concat_arrays(
            [function(*[col[chunk] for col in columns]) for chunk in slices]
        )

    return F.arrow_udf(by_chunk, result_type)


def offsets_of(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's parent list index after flattening lists of the given sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that start at `starts[i]` and have length `sizes[i]`."""
    offsets = offsets_of(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of `flatten_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(row_indices: np.ndarray, values: pa.Array, row_count: int) -> pa.Array:
    """Group `values` into one list per row by `row_indices`, which must be in ascending order."""
    offsets = np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


@dataclass(frozen=True)
class TextUnits:
    """Texts tokenized into words or single bytes.

    Unit `i` is `data[offsets[i]:offsets[i + 1]]`, and text `t` spans the units from `bounds[t]` up
    to `bounds[t + 1]`. Each word includes one trailing space.
    """

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of units in each text."""
        return np.diff(self.bounds)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the units and return the indices and the dictionary."""
        encoded = binary_array(self.data, self.offsets).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def split_bytes(texts: pa.Array) -> TextUnits:
    """Split texts into individual UTF-8 bytes."""
    data, offsets = flatten_to_bytes(texts)
    return TextUnits(data, np.arange(len(data) + 1), offsets)


class WordSplitter:
    """Splits texts into words on the ASCII `separators`, optionally lowercasing A to Z."""

    def __init__(self, separators: bytes = WHITE_SPACE, lower: bool = False):
        table = bytes.maketrans(separators, b" " * len(separators))
        self._table = table.lower() if lower else table

    def __call__(self, texts: pa.Array) -> TextUnits:
        return self.locate(texts)[0]

    def locate(self, texts: pa.Array) -> tuple[TextUnits, np.ndarray]:
        """Return the words and each word's end byte offset within its source text."""
        data, offsets = flatten_to_bytes(texts)
        translated = np.frombuffer(data.tobytes().translate(self._table), np.uint8)
        padded = np.insert(translated, offsets[1:], SPACE)
        offsets = offsets + np.arange(len(offsets))
        keep_mask = padded != SPACE
        ends = np.flatnonzero(keep_mask[:-1] & ~keep_mask[1:]) + 1
        keep_mask[ends] = True
        word_bytes = padded[keep_mask]
        word_offsets = np.concatenate([[0], np.flatnonzero(word_bytes == SPACE) + 1])
        words = TextUnits(word_bytes, word_offsets, np.searchsorted(ends, offsets))
        return words, ends - np.repeat(offsets[:-1], words.counts)


@dataclass(frozen=True)
class Ranges:
    """Half-open ranges of units, each relative to the start of its row's text."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.Array) -> "Ranges":
        """Build ranges from a list of (`start`, `end`) structs per row, treating nulls as empty."""
        row_indices = parent_indices(
            pc.list_value_length(lists).fill_null(0).to_numpy()
        )
        items = lists.flatten()
        return cls(
            row_indices, items.field("start").to_numpy(), items.field("end").to_numpy()
        )

    def to_lists(self, row_count: int) -> pa.Array:
        """Convert ranges sorted by row to one list per row; the inverse of `from_lists`."""
        return list_array(
            self.rows, struct_array(start=self.starts, end=self.ends), row_count
        )

    def merged(self, *others: "Ranges") -> "Ranges":
        """Return the sorted union with `others`, merging overlapping and adjacent ranges."""
        all_ranges = [self, *others]
        starts = np.sort(
            np.concatenate(
                [(ranges.rows << 32) + ranges.starts for ranges in all_ranges]
            )
        )
        ends = np.sort(
            np.concatenate([(ranges.rows << 32) + ranges.ends for ranges in all_ranges])
        )
        is_range_start = np.ones(len(starts), bool)
        is_range_start[1:] = starts[1:] > ends[:-1]
        starts = starts[is_range_start]
        ends = ends[np.roll(is_range_start, -1)]
        return Ranges(starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF)

    def sizes(self, row_count: int) -> np.ndarray:
        """Return the number of units covered in each row. The ranges must already be merged."""
        return np.bincount(self.rows, self.ends - self.starts, row_count).astype(
            np.int64
        )

    def cut_from(self, units: TextUnits) -> pa.Array:
        """Return each text's bytes with these ranges removed. The ranges must already be merged."""
        text_starts = units.bounds[self.rows]
        starts = units.offsets[text_starts + self.starts]
        ends = units.offsets[text_starts + self.ends]
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(units.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        removed_sizes = Ranges(self.rows, starts, ends).sizes(len(units.counts))
        return binary_array(
            units.data[keep_mask],
            units.offsets[units.bounds] - offsets_of(removed_sizes),
        )
