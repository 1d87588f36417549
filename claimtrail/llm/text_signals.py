"""Document-level text quality signals for any whitespace-delimited language."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from claimtrail.llm.chunks import (
    TextUnits,
    WordSplitter,
    chunked_udf,
    concat_ranges,
    flatten_to_bytes,
    parent_indices,
    run_start_mask,
)

# Each byte class yields one signal: the fraction of a text's bytes in that class.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "line_breaks": b"\n",
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "control_codes": bytes([*range(9), *range(14, 32), 127]),
}
_SHORT_WORD, _LONG_WORD = 3, 20

SIGNALS = (
    *_BYTE_CLASSES,
    "short_words",
    "long_words",
    "commonest_word",
    "doubled_words",
    "repeated_trigrams",
    "brevity",
)


def text_signals(text: Column | str) -> Column:
    """Compute `SIGNALS` as an array of ratios in [0, 1], which is empty if the text has no words."""
    return chunked_udf(_compute_signals, "array<float>")(text)


def _compute_signals(texts: pa.Array) -> pa.Array:
    words = WordSplitter(lower=True)(texts)
    has_words = words.counts > 0
    signals = np.column_stack([_byte_ratios(texts), *_word_ratios(words)])[has_words]
    offsets = np.append(0, np.cumsum(has_words)) * len(SIGNALS)
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), signals.astype(np.float32).ravel()
    )


def _byte_ratios(texts: pa.Array) -> np.ndarray:
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values(), 1):
        byte_to_class[list(class_bytes)] = class_id
    data, offsets = flatten_to_bytes(texts)
    sizes = np.diff(offsets)
    num_classes = len(_BYTE_CLASSES) + 1
    counts = np.bincount(
        parent_indices(sizes) * num_classes + byte_to_class[data],
        minlength=len(sizes) * num_classes,
    )
    return counts.reshape(-1, num_classes)[:, 1:] / np.maximum(sizes, 1)[:, None]


def _word_ratios(words: TextUnits) -> list[np.ndarray]:
    word_counts = words.counts
    rows = parent_indices(words.counts)
    codes = words.encoded()[0].astype(np.int64)
    lengths = np.diff(words.offsets) - 1

    def count_per_text(row_indices: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, minlength=len(word_counts))

    row_word_keys = rows << 32 | codes
    unique_keys, frequencies = np.unique_counts(row_word_keys)
    max_frequencies = np.zeros(len(word_counts), np.int64)
    np.maximum.at(max_frequencies, unique_keys >> 32, frequencies)

    starts = concat_ranges(words.bounds[:-1], np.maximum(word_counts - 2, 0))
    hashes = np.zeros(len(starts), np.int64)
    for offset in range(3):
        hashes = (hashes + codes[starts + offset]) * 0x2545F4914F6CDD1D
    trigrams = np.sort(rows[starts] << 32 | hashes >> 32 & 0xFFFFFFFF)

    totals = [
        count_per_text(rows[lengths <= _SHORT_WORD]),
        count_per_text(rows[lengths >= _LONG_WORD]),
        max_frequencies - 1,
        count_per_text(rows[~run_start_mask(row_word_keys)]),
        count_per_text(trigrams[~run_start_mask(trigrams)] >> 32),
        1,
    ]
    return [total / np.maximum(word_counts, 1) for total in totals]
