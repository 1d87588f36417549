"""Detect and remove benchmark passages from training documents, using one FM-index per shard.

Each task indexes a few megabytes of documents at a time, runs a backward search for every
benchmark phrase, locates the matches and merges them into removal spans. Words are compared
exactly, not by hash.

The phrases are sent to tasks as a size-bounded broadcast, so the corpus is scanned once with no
shuffle. Larger benchmarks are searched block by block, merging each pass with the materialized
results of the previous ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtrail.llm.chunks import (
    Ranges,
    TextUnits,
    WordSplitter,
    chunked_udf,
    concat_ranges,
    list_array,
    offsets_of,
    parent_indices,
    split_bytes,
    struct_array,
)
from claimtrail.llm.fm_index import FmIndex
from claimtrail.llm.frames import (
    wrap_with_doc_key,
    materialize_table,
    unwrap_rows,
    wrapped,
)
from claimtrail.operators.joins import lookup
from claimtrail.operators.ordered import with_running_totals
from claimtrail.operators.rows import union_by_name

WINDOW_WORDS = 10
SHARD_BYTES = 5 << 20
BLOCK_BYTES = 8 << 20

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_BETWEEN_DOCUMENTS, _FIRST_WORD = 1, 2
_RANGES_SCHEMA = "array<struct<start long, end long>>"
_FINDINGS_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, hits {_RANGES_SCHEMA}, spans {_RANGES_SCHEMA}, "
    "rest binary"
)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag every occurrence of `window_words` consecutive words from a benchmark item.

    `benchmark` must have `item_id` and `text` columns. Text is split on non-alphanumeric ASCII
    characters, and A-Z is lowercased. Items shorter than the window are matched in full; items
    with no words are skipped. Adds `n_words`, `n_hit`, `item_ids` (sorted distinct strings),
    `spans` (merged UTF-8 byte ranges) and `clean_text` (the text with those spans removed).

    If a text is null or has no matches, `clean_text` equals `text`. Items that share an id count
    as one; items with a null id are matched but omitted from `item_ids`. Rows are processed
    independently. `shard_bytes` and `block_bytes` bound memory and do not affect the result.
    """
    docs_df = wrap_with_doc_key(documents)
    annotated_df = None
    for items in _iter_benchmark_blocks(benchmark, block_bytes):
        if annotated_df is None:
            input_df = docs_df.withColumn(
                "earlier", F.lit(None).cast(f"struct<{_FINDINGS_SCHEMA}>")
            )
        else:
            prior_hits = F.struct("found.hits", "item_ids").alias("earlier")
            input_df = lookup(
                docs_df,
                materialize_table(annotated_df.select("doc", prior_hits).distinct()),
                ["doc"],
            )
        phrases_bc = documents.sparkSession.sparkContext.broadcast(
            _Phrases.of(items, window_words)
        )
        search_udf = chunked_udf(
            partial(_search_shard, block=phrases_bc), _FINDINGS_SCHEMA, shard_bytes
        )
        item_ids = F.array_union(
            "found.item_ids", F.coalesce("earlier.item_ids", F.array())
        )
        annotated_df = input_df.withColumn("found", search_udf("text", "earlier.hits"))
        annotated_df = annotated_df.withColumn("item_ids", F.sort_array(item_ids))
    remaining_text = F.col("found.rest").cast("string")
    return unwrap_rows(
        annotated_df,
        n_words=F.col("found.n_words"),
        n_hit=F.col("found.n_hit"),
        item_ids=F.col("item_ids"),
        spans=F.col("found.spans"),
        clean_text=F.when(F.col("found.n_hit") > 0, remaining_text).otherwise(
            F.col("row.text")
        ),
    )


def remove_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the rows that are safe to train on, with a `clean_text` free of benchmark n-grams.

    Rows without matches are kept unchanged, including those with null text. A row is dropped if
    all its words match, or if removing a span joins the surrounding words into a new match, which
    a second pass over the cleaned texts detects. `options` are forwarded to `decontaminate`.
    """
    annotate = partial(decontaminate, benchmark=benchmark, **options)
    annotated_df = annotate(wrapped(documents).select("row.doc_id", "row.text", "row"))
    has_hits = F.col("n_hit") > 0
    remaining_text = F.when(has_hits, F.col("clean_text")).alias("text")
    annotated_df = materialize_table(
        annotated_df.select("doc_id", remaining_text, "row", "n_hit", "n_words")
    )
    rechecked_df = annotate(
        annotated_df.filter(has_hits & (F.col("n_hit") < F.col("n_words")))
    )
    clean_df = union_by_name(
        *[
            df.filter(~has_hits).select("row", "text")
            for df in (annotated_df, rechecked_df)
        ]
    )
    return unwrap_rows(clean_df, clean_text=F.coalesce("text", "row.text"))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the benchmark items in one or more blocks of at most `block_bytes` plus one item."""
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    items_df = benchmark.select(F.col("item_id").cast("string"), "text").filter(
        F.length("text") > 0
    )
    total_bytes = items_df.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items_df.toArrow()
        return
    cumulative_df = with_running_totals(
        items_df.distinct(), [], ["item_id", "text"], {"reach": item_bytes}
    )
    blocks_df = materialize_table(
        cumulative_df.withColumn("block", F.floor((F.col("reach") - 1) / block_bytes))
    )
    for block_id in range((total_bytes - 1) // block_bytes + 1):
        yield blocks_df.filter(F.col("block") == block_id).toArrow()


@dataclass(frozen=True)
class _Phrases:
    """The distinct word n-grams (phrases) in a block of benchmark items.

    Phrase `i` is `words[ends[i] - lengths[i]:ends[i]]`, as indices into `vocabulary`. The items
    containing it are `items[item_offsets[i]:item_offsets[i + 1]]`, as indices into `item_ids`.
    """

    vocabulary: pa.Array
    words: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, block: pa.Table, window_words: int) -> "_Phrases":
        tokens = WordSplitter(_SEPARATORS, lower=True)(block["text"].combine_chunks())
        word_ids, vocabulary = tokens.encoded()
        ngram_counts = np.maximum(tokens.counts - window_words + 1, tokens.counts > 0)
        item_indices = parent_indices(ngram_counts)
        starts = concat_ranges(tokens.bounds[:-1], ngram_counts)
        lengths = np.minimum(tokens.counts, window_words)[item_indices]
        phrase_ids = np.zeros(len(starts), np.int64)
        for offset in range(window_words):
            symbols = np.where(
                offset < lengths, word_ids.take(starts + offset, mode="clip") + 1, 0
            )
            _, first_indices, phrase_ids, phrase_counts = np.unique_all(
                phrase_ids << 32 | symbols
            )
        return cls(
            vocabulary,
            word_ids,
            (starts + lengths)[first_indices],
            lengths[first_indices],
            offsets_of(phrase_counts),
            item_indices[np.argsort(phrase_ids)],
            block["item_id"].combine_chunks(),
        )

    def occurrences(self, shard: TextUnits) -> tuple[np.ndarray, Ranges]:
        """Return the phrase id and word range of every match in a shard."""
        word_ids, vocabulary = shard.encoded()
        index = FmIndex(
            np.insert(word_ids + _FIRST_WORD, shard.bounds[1:], _BETWEEN_DOCUMENTS)
        )
        vocab_symbols = pc.add(pc.index_in(self.vocabulary, vocabulary), _FIRST_WORD)
        symbols = vocab_symbols.fill_null(-1).to_numpy()[self.words]
        first_rows, counts = index.search(symbols, self.ends, self.lengths)
        phrase_ids = parent_indices(counts)
        positions = index.locate(concat_ranges(first_rows, counts))
        doc_offsets = shard.bounds + np.arange(len(shard.bounds))
        rows = np.searchsorted(doc_offsets, positions, "right") - 1
        starts = positions - doc_offsets[rows]
        return phrase_ids, Ranges(rows, starts, starts + self.lengths[phrase_ids])

    def ids_by_row(
        self, phrase_ids: np.ndarray, rows: np.ndarray, row_count: int
    ) -> pa.Array:
        """Return the ids of the benchmark items matched in each row."""
        rows, phrase_ids = np.divmod(np.unique(rows << 32 | phrase_ids), 1 << 32)
        counts = np.diff(self.item_offsets)[phrase_ids]
        item_indices = self.items[concat_ranges(self.item_offsets[phrase_ids], counts)]
        rows, item_indices = np.divmod(
            np.unique(np.repeat(rows, counts) << 32 | item_indices), 1 << 32
        )
        ids = self.item_ids.take(item_indices)
        has_id = ids.is_valid().to_numpy(zero_copy_only=False)
        return list_array(rows[has_id], ids.drop_null(), row_count)


def _search_shard(
    texts: pa.Array, earlier_hits: pa.Array, block: Broadcast
) -> pa.Array:
    words, word_ends = WordSplitter(_SEPARATORS, lower=True).locate(texts)
    phrase_ids, occurrences = block.value.occurrences(words)
    hits = occurrences.merged(Ranges.from_lists(earlier_hits))
    first_word = words.bounds[hits.rows] + hits.starts
    last_word = words.bounds[hits.rows] + hits.ends - 1
    first_word_length = words.offsets[first_word + 1] - words.offsets[first_word] - 1
    spans = Ranges(
        hits.rows, word_ends[first_word] - first_word_length, word_ends[last_word]
    )
    n_hit = hits.sizes(len(texts))
    return struct_array(
        n_words=words.counts,
        n_hit=n_hit,
        item_ids=block.value.ids_by_row(phrase_ids, occurrences.rows, len(texts)),
        hits=hits.to_lists(len(texts)),
        spans=spans.to_lists(len(texts)),
        rest=spans.cut_from(split_bytes(pc.if_else(n_hit > 0, texts, ""))),
    )
