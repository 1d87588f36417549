"""Deduplicate word-level passages across a corpus using seed-and-extend matching.

1. Join documents on their winnowed anchors. Each occurrence of a seed is paired only with the
   earliest one, so the number of pairs is linear in the number of copies rather than quadratic.
2. Extend each pair left and right, word by word, across the windows of its anchor.
3. A window outside the match may still equal one at a later occurrence of the seed. Rejoin these
   few windows, found at the edges of repeats, using the whole window as the seed.
4. Merge adjacent or overlapping matches into maximal repeats.

Text is shuffled only for anchors with a repeated seed, and hot seeds are salted.
"""

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtrail.llm.anchors import Winnowing, filter_repeated_seeds
from claimtrail.llm.chunks import Ranges, WordSplitter, chunked_udf, struct_array
from claimtrail.llm.frames import (
    briefly_stored,
    wrap_with_doc_key,
    materialize_table,
    unwrap_rows,
)
from claimtrail.operators.joins import lookup, salted_lookup
from claimtrail.operators.rows import first_per_key, union_by_name

MIN_WORDS = 20
SEED_WORDS = 7

_REMOVAL_SCHEMA = "n_words long, n_removed long, removed array<struct<start long, end long>>, kept_text string"
_earliest_per_seed = partial(first_per_key, keys=["seed"], order=["doc", "position"])


def remove_repeated_passages(
    documents: DataFrame, min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS
) -> DataFrame:
    """Remove every sequence of `min_words` consecutive words that has an earlier occurrence.

    Words are split on ASCII whitespace and compared exactly. An occurrence is earlier if it has a
    smaller `doc_id` or starts at a lower position in the same document. Adds `n_words`, `n_removed`,
    `removed` (word index ranges) and `kept_text` (the remaining words joined by single spaces).

    Nothing is removed from null, empty or short texts. Duplicate rows count as one document and are
    not matched against each other. Null ids sort first. `seed_words` affects performance only.
    """
    texts = wrap_with_doc_key(documents)
    repeats = _find_maximal_repeats(
        texts, Winnowing(WordSplitter(), min_words, seed_words)
    )
    ranges = repeats.groupBy("doc").agg(
        F.collect_list(F.struct("start", "end")).alias("ranges")
    )
    removal = chunked_udf(_remove_word_ranges, _REMOVAL_SCHEMA)("text", "ranges")
    return unwrap_rows(
        lookup(texts, ranges, ["doc"]).select("row", removal.alias("removal")),
        n_words=F.col("removal.n_words"),
        n_removed=F.col("removal.n_removed"),
        removed=F.col("removal.removed"),
        kept_text=F.col("removal.kept_text"),
    )


def find_repeated_passages(
    documents: DataFrame, min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS
) -> DataFrame:
    """Return the passages that `remove_repeated_passages` removes, with their source locations.

    Words [`start`, `end`) of `doc_id` also occur at `source_start` in `source_id`. A repeat extends
    only as far as its windows first occurred in that same source passage, so repeats may overlap.
    """
    winnowing = Winnowing(WordSplitter(), min_words, seed_words)
    return _find_maximal_repeats(wrap_with_doc_key(documents), winnowing).select(
        "doc.doc_id",
        "start",
        "end",
        F.col("source.doc_id").alias("source_id"),
        (F.col("start") + F.col("shift")).alias("source_start"),
    )


def _find_maximal_repeats(texts: DataFrame, winnowing: Winnowing) -> DataFrame:
    window_size = winnowing.window
    anchors = winnowing.shared_anchors(texts).drop("count")
    sources = materialize_table(
        _earliest_per_seed(anchors).withColumn("is_source", F.lit(True))
    )
    with briefly_stored(
        winnowing.with_fragments(union_by_name(anchors, sources), texts)
    ) as fragments:
        pairs = _pair_with_earliest(
            fragments.filter(F.isnull("is_source")), fragments.filter("is_source")
        )
        matches = materialize_table(_extend_seed_matches(pairs, window_size))
    periodic_matches = anchors.filter(F.isnull("seed")).select(
        "doc",
        F.col("doc").alias("source"),
        (F.col("position") - F.col("first")).alias("shift"),
        F.col("first").alias("start"),
        (F.col("last") + window_size).alias("end"),
    )
    valid_matches = matches.filter(F.col("end") - F.col("start") >= window_size)
    return materialize_table(
        _merge_adjacent_matches(
            union_by_name(
                valid_matches,
                periodic_matches,
                _reseed_mismatches(matches, window_size),
            )
        )
    )


def _pair_with_earliest(occurrences: DataFrame, earliest: DataFrame) -> DataFrame:
    """Join later occurrences to their seed's `earliest`, adding `source` and the offset `shift`."""
    earliest_by_seed = earliest.select("seed", F.struct("*").alias("earliest"))
    shift = F.col("earliest.position") - F.col("position")
    return (
        salted_lookup(occurrences, earliest_by_seed, ["seed"], "inner")
        .withColumns({"source": F.col("earliest.doc"), "shift": shift})
        .filter((F.col("doc") != F.col("source")) | (F.col("shift") != 0))
    )


def _extend_seed_matches(pairs: DataFrame, window_size: int) -> DataFrame:
    """Extend each seed to [`start`, `end`), keeping `fragment` if it differs from the source's."""

    def split_at_anchor(words_col: str, prefix: str) -> tuple[Column, Column]:
        offset = F.col(f"{prefix}position") - F.col(f"{prefix}first")
        return F.reverse(F.slice(words_col, 1, offset)), F.slice(
            words_col, offset + 1, window_size
        )

    left_len, right_len = map(
        _common_prefix_length,
        split_at_anchor("ours", ""),
        split_at_anchor("theirs", "earliest."),
    )
    is_aligned = F.col("first") + F.col("shift") == F.col("earliest.first")
    differs = ~(is_aligned & (F.col("fragment") == F.col("earliest.fragment")))
    fragment = F.when(differs, F.col("fragment"))
    source_fragment = F.when(differs, F.col("earliest.fragment"))
    return pairs.withColumns(
        {"ours": _words(fragment), "theirs": _words(source_fragment)}
    ).select(
        "doc",
        "source",
        "shift",
        "first",
        "last",
        F.coalesce(F.col("position") - left_len, "first").alias("start"),
        F.coalesce(F.col("position") + right_len, F.col("last") + window_size).alias(
            "end"
        ),
        fragment.alias("fragment"),
    )


def _reseed_mismatches(matches: DataFrame, window_size: int) -> DataFrame:
    """Find matches among the windows that differ from their seed's earliest occurrence.

    Identical windows share a seed, so if one differs from that occurrence they all do. The join key
    is the window's SHA-256 hash truncated to 128 bits.
    """
    words = F.col("words")
    fragment_start = F.col("first")

    def build_window_seed(start: Column) -> Column:
        text = F.array_join(
            F.slice(words, start - fragment_start + 1, window_size), " "
        )
        seed = F.unhex(F.substring(F.sha2(text, 256), 1, 32))
        return F.struct(start.alias("position"), seed.alias("seed"))

    unmatched_starts = F.filter(
        F.sequence("first", "last"),
        lambda start: (start < F.col("start")) | (start + window_size > F.col("end")),
    )
    windows = (
        matches.filter(F.isnotnull("fragment"))
        .withColumn("words", _words(F.col("fragment")))
        .select("doc", F.inline(F.transform(unmatched_starts, build_window_seed)))
    )
    repeated = materialize_table(
        filter_repeated_seeds(materialize_table(windows)).drop("count")
    )
    range_cols = {"start": F.col("position"), "end": F.col("position") + window_size}
    return _pair_with_earliest(repeated, _earliest_per_seed(repeated)).withColumns(
        range_cols
    )


def _merge_adjacent_matches(matches: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping matches that have the same `doc`, `source` and `shift`."""
    group_keys = ["doc", "source", "shift"]
    window_spec = Window.partitionBy(*group_keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.select(*group_keys, "start", "end")
        .withColumn("is_new", F.col("start") > prev_max_end)
        .withColumn("chain", F.count_if("is_new").over(window_spec))
        .groupBy(*group_keys, "chain")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("chain")
    )


def _words(fragment: Column) -> Column:
    return F.split(F.rtrim(fragment.cast("string")), " ")


def _common_prefix_length(these: Column, those: Column) -> Column:
    is_equal = F.zip_with(these, those, lambda x, y: x.eqNullSafe(y))
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _remove_word_ranges(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    words = WordSplitter()(texts)
    removed = Ranges.from_lists(ranges).merged()
    return struct_array(
        n_words=words.counts,
        n_removed=removed.sizes(len(texts)),
        removed=removed.to_lists(len(texts)),
        kept_text=pc.ascii_rtrim(removed.cut_from(words).view(pa.string()), " "),
    )
