"""Group near-duplicate documents by SimHash fingerprint, using Golay codes as blocking keys.

The search runs on distinct fingerprints, so exact duplicates add no search cost. Fingerprints that
share a fuzzy key are self-joined and filtered by Hamming distance. That join is quadratic in the
bucket size, so fingerprints in oversized buckets are linked through their one-bit neighbours
instead, which is exact and linear. The groups are the connected components of the resulting graph.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from claimtrail.llm.chunks import (
    WordSplitter,
    chunked_udf,
    concat_ranges,
    parent_indices,
)
from claimtrail.llm.frames import wrap_with_doc_key, materialize_table, unwrap_rows
from claimtrail.llm.golay import MAX_DISTANCE, GolayKeys
from claimtrail.operators.graph import connected_components
from claimtrail.operators.joins import lookup, salted_lookup
from claimtrail.operators.rows import first_per_key, union_by_name

SHINGLE_WORDS = 3
HASH_SEED = 42
BUCKET_SIZE = 16


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a signed long: the bitwise majority of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A-Z lower-cased. Repeated shingles count each time,
    and tied bits are zero. A text with fewer than `shingle_words` words forms a single shingle.
    Null texts and texts without words hash to zero.
    """
    return chunked_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Add `fingerprint` and `component_id` columns to each document.

    Documents are linked if their fingerprints are within Hamming distance `max_distance`, and
    `component_id` is the smallest `doc_id` in the connected component. Null ids are ignored, so it
    is null only if every id in the component is null. Texts without words are not special-cased.
    """
    texts = wrap_with_doc_key(documents)
    groups = _group_by_fingerprint(texts, shingle_words, max_distance)
    return unwrap_rows(
        lookup(texts, groups, ["doc"]),
        fingerprint=F.col("fingerprint"),
        component_id=F.col("leader.doc_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group found by `group_near_duplicates`.

    If that document has several rows, ties are broken by sorting the other columns as JSON.
    """
    texts = wrap_with_doc_key(documents)
    leaders = _group_by_fingerprint(texts, shingle_words, max_distance).filter(
        F.col("doc") == F.col("leader")
    )
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    deduplicated = first_per_key(texts.select("doc", "row"), ["doc"], [tiebreaker])
    return unwrap_rows(deduplicated.join(leaders, "doc", "left_semi"))


def fingerprint_links(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges (`a`, `b`) that transitively connect all fingerprints within `max_distance`.

    The `fingerprint` column must be distinct. Pairwise comparison is limited to buckets of at most
    `bucket_size`, which affects performance only.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"Golay keys find distances from 0 to {MAX_DISTANCE} bits.")
    generate_keys = partial(_fuzzy_keys, golay=GolayKeys(), bucket_size=bucket_size)
    # Key generation expands the input about 100x, so partitions must not be coalesced based on
    # input size. Sorting keeps the salting deterministic across task retries.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    is_oversized = F.isnotnull("salt") | (F.col("count") > bucket_size)
    candidates = materialize_table(
        fingerprints.select("fingerprint")
        .repartition(num_partitions, "fingerprint")
        .sortWithinPartitions("fingerprint")
        .mapInArrow(generate_keys, "key long, salt long, fingerprint long")
        .withColumn("count", F.count("*").over(Window.partitionBy("key", "salt")))
        .filter(is_oversized | (F.col("count") > 1))
    )

    small_buckets = candidates.filter(~is_oversized)
    left, right = (
        small_buckets.select("key", F.col("fingerprint").alias(name)) for name in "ab"
    )
    pairs = left.join(right, "key").drop("key").filter(F.col("a") < F.col("b"))
    star_edges = _build_star_edges(
        candidates.filter(is_oversized).select("fingerprint").distinct()
    )
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return (
        union_by_name(pairs, star_edges)
        .filter(distance.between(1, max_distance))
        .distinct()
    )


def _build_star_edges(fingerprints: DataFrame) -> DataFrame:
    """Build a star graph over the fingerprints (at most 65) within one bit of each centre value.

    The hub is the centre itself when present, so the edges also cover a Hamming distance of one.
    """
    flip_masks = F.array(
        F.lit(0), *[F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(64)]
    )
    centre_window = Window.partitionBy("centre").orderBy(F.col("flip") != 0, "b")
    return (
        fingerprints.select(
            F.col("fingerprint").alias("b"), F.explode(flip_masks).alias("flip")
        )
        .withColumn("centre", F.col("b").bitwiseXOR(F.col("flip")))
        .select(F.first("b").over(centre_window).alias("a"), "b")
    )


def _group_by_fingerprint(
    texts: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each distinct `doc` with its `fingerprint` and its group's canonical key, `leader`."""

    def get_min_doc_per_key(df: DataFrame, key: str) -> DataFrame:
        return first_per_key(
            df.select(key, "doc"), [key], [F.isnull("doc.doc_id"), "doc"]
        )

    fingerprinted = texts.select(
        "doc", fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprinted = materialize_table(fingerprinted.distinct())
    representatives = materialize_table(
        get_min_doc_per_key(fingerprinted, "fingerprint")
    )
    edges = fingerprint_links(representatives, max_distance)
    components = connected_components(
        edges.select(*[F.hex(name).alias(name) for name in "ab"])
    )
    members = materialize_table(
        representatives.withColumn("node", F.hex("fingerprint"))
        .join(components, "node", "left")
        .select(
            "fingerprint", "doc", F.coalesce("component", "node").alias("component")
        )
    )
    leaders = get_min_doc_per_key(members, "component").withColumnRenamed(
        "doc", "leader"
    )
    leader_lookup = salted_lookup(members.drop("doc"), leaders, ["component"]).drop(
        "component"
    )
    return salted_lookup(fingerprinted, leader_lookup, ["fingerprint"])


def _fuzzy_keys(
    batches: Iterator[pa.RecordBatch], golay: GolayKeys, bucket_size: int
) -> Iterator[pa.RecordBatch]:
    """Expand each fingerprint into one row per Golay key, salting hot keys.

    `bucket_size + 1` unsalted rows are enough to detect an oversized bucket. Further rows for that
    key in a batch need not be co-located, so each gets a unique `salt` to avoid skew.
    """
    max_unsalted = bucket_size + 1
    for batch in batches:
        keys, fingerprints = golay.keys(batch["fingerprint"].to_numpy())
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        fingerprints = fingerprints[order]
        is_unsalted = np.ones(len(keys), bool)
        is_unsalted[max_unsalted:] = keys[max_unsalted:] != keys[:-max_unsalted]
        salts = pa.array(fingerprints, mask=is_unsalted)
        yield pa.record_batch({"key": keys, "salt": salts, "fingerprint": fingerprints})


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = WordSplitter(lower=True)(texts)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    rows = parent_indices(shingle_counts)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    starts = words.offsets[first_words].tolist()
    ends = (
        words.offsets[np.minimum(first_words + shingle_words, words.bounds[rows + 1])]
        - 1
    ).tolist()
    data = words.data.tobytes()
    hashes = [
        xxh64_intdigest(data[start:end], HASH_SEED) for start, end in zip(starts, ends)
    ]
    hashes = np.array(hashes, np.uint64)

    has_words = shingle_counts > 0
    row_offsets = np.searchsorted(rows, np.flatnonzero(has_words))
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        votes = np.add.reduceat(hashes >> bit & 1, row_offsets)
        fingerprints[has_words] |= (2 * votes > shingle_counts[has_words]).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))
