"""Deduplicate byte-level substrings across a corpus using a bucketed suffix array.

Suffixes are bucketed by the winnowed anchor of their first `min_bytes` bytes rather than by prefix.
Suffixes that match on those bytes still share a bucket, but adjacent suffixes are shuffled together
as one text fragment, and singleton buckets need not be shuffled at all. Each task sorts its buckets
with deep-shallow sort. In a run of equal suffixes, the earliest is the first occurrence and every
other one starts a duplicate.

Buckets too large for one task are deduplicated, so identical fragments are sorted once, and split
on progressively longer substrings that equal suffixes must share. The result remains exact.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtrail.llm.anchors import Winnowing
from claimtrail.llm.chunks import (
    Ranges,
    chunked_udf,
    concat_ranges,
    flatten_to_bytes,
    parent_indices,
    run_start_mask,
    split_bytes,
    struct_array,
)
from claimtrail.llm.deep_shallow import sort_suffixes
from claimtrail.llm.frames import (
    briefly_stored,
    wrap_with_doc_key,
    materialize_table,
    unwrap_rows,
)
from claimtrail.operators.joins import count_rows_per_key, lookup, salted_lookup
from claimtrail.operators.rows import first_per_key, union_by_name

MIN_BYTES = 100
SEED_BYTES = 26
BUCKET_FRAGMENTS = 2_000

# Factor by which the zone width shrinks each time an oversized bucket is split.
_FAN_OUT = 5
_REMOVAL_SCHEMA = (
    "n_removed long, removed array<struct<start long, end long>>, kept_bytes binary"
)


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    seed_bytes: int = SEED_BYTES,
    bucket_fragments: int = BUCKET_FRAGMENTS,
) -> DataFrame:
    """Remove every substring of `min_bytes` UTF-8 bytes that has an earlier occurrence.

    An occurrence is earlier if it has a smaller `doc_id` or starts at a lower offset in the same
    document. Substrings may overlap but never span documents. Adds `n_bytes`, `n_removed`, `removed`
    (maximal byte ranges) and `kept_bytes`, which is binary because a range may end mid-character.

    Nothing is removed from null, empty or short texts. Duplicate rows count as one document and are
    not matched against each other. Null ids sort first. `seed_bytes` and `bucket_fragments` affect
    performance only.
    """
    texts = wrap_with_doc_key(documents)
    winnowing = Winnowing(split_bytes, min_bytes, seed_bytes)
    anchors = winnowing.shared_anchors(texts)
    lead = (F.col("position") - F.col("first")).alias("lead")
    fragments = winnowing.with_fragments(anchors, texts).select(
        "seed", "count", "doc", "position", lead, "fragment"
    )
    schema = f"doc {texts.schema['doc'].dataType.simpleString()}, start long, end long"
    with briefly_stored(fragments) as fragments:
        first_occurrences = materialize_table(
            _split_large_buckets(fragments, winnowing, bucket_fragments)
            .repartition("seed")
            .sortWithinPartitions("seed", "doc", "position")
            .mapInArrow(partial(_find_first_occurrences, depth=min_bytes), schema)
        )
    candidates = anchors.select(
        "doc", F.col("first").alias("start"), (F.col("last") + 1).alias("end")
    )
    starts = (
        union_by_name(
            candidates.withColumn("sign", F.lit(1)),
            first_occurrences.withColumn("sign", F.lit(-1)),
        )
        .groupBy("doc")
        .agg(F.collect_set(F.struct("start", "end", "sign")).alias("starts"))
    )
    removal = chunked_udf(
        partial(_remove_byte_ranges, depth=min_bytes), _REMOVAL_SCHEMA
    )("text", "starts")
    return unwrap_rows(
        lookup(texts, starts, ["doc"]).withColumn("removal", removal),
        n_bytes=F.octet_length("text").cast("long"),
        n_removed=F.col("removal.n_removed"),
        removed=F.col("removal.removed"),
        kept_bytes=F.col("removal.kept_bytes"),
    )


def _split_large_buckets(
    fragments: DataFrame, winnowing: Winnowing, max_size: int
) -> DataFrame:
    """Split buckets to at most `max_size` fragments per `seed`, preserving all first occurrences.

    A fragment starts `lead` bytes before its anchor, which is at `position`.
    """
    zone_widths = [1]
    while zone_widths[-1] * _FAN_OUT <= winnowing.window - winnowing.seed_length:
        zone_widths.append(zone_widths[-1] * _FAN_OUT)
    small_buckets = []
    for zone_width in reversed(zone_widths):
        oversized = fragments.filter(F.col("count") > max_size).drop("count")
        if oversized.isEmpty():
            break
        small_buckets.append(
            fragments.filter(F.coalesce("count", F.lit(0)) <= max_size)
        )
        fragments = materialize_table(
            _deduplicate_fragments(
                _split_fragments(
                    _deduplicate_fragments(oversized), zone_width, winnowing
                )
            )
        )
        if zone_width > 1:
            sizes = count_rows_per_key(fragments, ["seed"]).filter(
                F.col("count") > max_size
            )
            fragments = materialize_table(
                salted_lookup(fragments, sizes, ["seed"], sizes=sizes)
            )
    return union_by_name(*small_buckets, fragments).drop("count")


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    """Keep the earliest copy of each fragment; later copies cannot contain a first occurrence."""
    return first_per_key(fragments, ["seed", "lead", "fragment"], ["doc", "position"])


def _split_fragments(
    fragments: DataFrame, zone_width: int, winnowing: Winnowing
) -> DataFrame:
    """Split fragments into zones, binning suffixes by how far before the anchor they start.

    The new seed hashes the substring covered by every suffix in the zone. At `zone_width` 1 this is
    the whole window, so deduplication leaves one fragment per bucket.
    """
    window_size = winnowing.window
    lead = F.col("lead")
    min_lead = F.col("near")
    last_lead = lead - (F.octet_length("fragment") - window_size)
    max_lead = F.least(
        min_lead + zone_width - 1, F.lit(window_size - winnowing.seed_length)
    )
    new_lead = F.least(max_lead, lead)
    new_last_lead = F.greatest(min_lead, last_lead)
    shared_bytes = F.substring(
        "fragment", lead - min_lead + 1, window_size - (max_lead - min_lead)
    )
    new_fragment = F.substring(
        "fragment", lead - new_lead + 1, window_size + new_lead - new_last_lead
    )
    zone_starts = F.sequence(
        last_lead - last_lead % zone_width, lead, F.lit(zone_width)
    )
    return fragments.withColumn("near", F.explode(zone_starts)).select(
        F.xxhash64(min_lead, shared_bytes).alias("seed"),
        "doc",
        "position",
        new_lead.alias("lead"),
        new_fragment.alias("fragment"),
    )


def _find_first_occurrences(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of start positions at which a `depth`-byte substring first occurs."""
    for batch in _align_batches_to_buckets(batches):
        data, offsets = flatten_to_bytes(batch["fragment"])
        suffix_counts = np.diff(offsets) - depth + 1
        rows = parent_indices(suffix_counts)
        starts = concat_ranges(offsets[:-1], suffix_counts)
        leads = (batch["lead"].to_numpy() + offsets[:-1])[rows] - starts
        buckets = (
            np.cumsum(run_start_mask(batch["seed"].to_numpy()))[rows] * depth - leads
        )
        order, is_run_start = sort_suffixes(data, starts, buckets, depth)
        first_indices = order[is_run_start]
        positions = (
            batch["position"].to_numpy()[rows[first_indices]] - leads[first_indices]
        )
        ranges = Ranges(rows[first_indices], positions, positions + 1).merged()
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(ranges.rows),
                "start": ranges.starts,
                "end": ranges.ends,
            }
        )


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `seed` so that no bucket spans a batch boundary."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        seeds = batch["seed"].to_numpy()
        last_bucket_start = int(np.searchsorted(seeds, seeds[-1]))
        pending = [batch[last_bucket_start:]]
        if last_bucket_start:
            yield batch[:last_bucket_start]
    yield from pending


def _remove_byte_ranges(texts: pa.Array, starts: pa.Array, depth: int) -> pa.Array:
    """Remove `depth` bytes at each candidate start (sign 1), except first occurrences (sign -1)."""
    ranges = Ranges.from_lists(starts)
    signs = starts.flatten().field("sign").to_numpy()
    rows = np.tile(ranges.rows, 2)
    positions = np.concatenate([ranges.starts, ranges.ends])
    order = np.argsort(rows << 32 | positions)
    rows, positions = rows[order], positions[order]
    coverage = np.cumsum(np.concatenate([signs, -signs])[order])
    repeats = np.flatnonzero((coverage[:-1] > 0) & (positions[1:] > positions[:-1]))
    removed = Ranges(
        rows[repeats], positions[repeats], positions[repeats + 1] - 1 + depth
    ).merged()
    return struct_array(
        n_removed=removed.sizes(len(texts)),
        removed=removed.to_lists(len(texts)),
        kept_bytes=removed.cut_from(split_bytes(texts)),
    )
