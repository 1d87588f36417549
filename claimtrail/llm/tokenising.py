"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from claimtrail.llm.chunks import (
    WordSplitter,
    binary_array,
    chunk_slices,
    concat_ranges,
    list_array,
    offsets_of,
    parent_indices,
)

SEQUENCE_TOKENS = 2048
END_ID = 0

_CHUNK_BYTES = 5 << 20
_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 2_000
_ID_LISTS = pa.list_(pa.uint32())


def token_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the ids into pieces of at most `max_tokens`.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (packed little-endian uint32). Other columns are dropped. A null or empty text yields only
    `end_id`. Every row is encoded, including duplicates and rows with a null id.

    `tokenizer_file` is a `tokenizers` JSON file that is needed only on the driver. Set `by_word` if
    the tokenizer discards whitespace and encodes words independently: each distinct word is then
    encoded once, which produces the same ids much faster.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder = _WordEncoder(tokenizer) if by_word else _TextEncoder(tokenizer)
    # Workers reuse broadcast values, so the encoder's word cache persists across tasks.
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)
    texts = documents.select("doc_id", "text")
    return texts.mapInArrow(
        partial(
            _pieces, encoder=broadcast_encoder, max_tokens=max_tokens, end_id=end_id
        ),
        f"doc_id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary",
    )


class _TextEncoder:
    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets that delimit each text."""
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        id_lists = pa.array(
            [encode(text or "").ids for text in texts.to_pylist()], _ID_LISTS
        )
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()


class _WordEncoder:
    """Encoder that caches token ids per word. Once the cache is full, new words are not cached."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], _ID_LISTS)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets that delimit each text."""
        words = WordSplitter()(texts)
        codes, unique_words = words.encoded()
        cached_codes = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[cached_codes[cached_codes >= 0]] = np.flatnonzero(
            cached_codes >= 0
        )
        uncached_words = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        ids = pa.concat_arrays([self._ids, *self._encode_words(uncached_words)])
        if len(self._words) < _WORD_CACHE_SIZE:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        id_lists = ids.take(cache_indices).take(codes)
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[words.bounds]

    def _encode_words(self, words: pa.Array) -> Iterator[pa.Array]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            encoded = self._tokenizer.encode(
                [word[:-1].decode(errors="replace") for word in batch],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids = pa.array(encoded.ids, pa.uint32())
            yield list_array(np.array(encoded.word_ids), ids, len(batch))


def _pieces(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, max_tokens: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(batch["text"], _CHUNK_BYTES):
            ids, offsets = encoder.value.encode(batch["text"][chunk])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            token_counts = np.diff(offsets).astype(np.int64) + 1
            piece_counts = (token_counts + max_tokens - 1) // max_tokens
            rows = parent_indices(piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(
                token_counts[rows] - piece_indices * max_tokens, max_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk].take(rows),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_tokens,
                    "length": lengths,
                    "ids": binary_array(
                        ids.view(np.uint8), ids.itemsize * offsets_of(lengths)
                    ),
                }
            )
