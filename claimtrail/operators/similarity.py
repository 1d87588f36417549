"""Fuzzy text joins, implemented as equi-joins on blocking keys.

Both operators take distinct values in a `text` column and distinct candidates in `partner`. Each
text explodes into many keys, which Spark's size estimates miss, so joins on those keys use a merge
hint to prevent a broadcast.
"""

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtrail.functions.text import trigrams
from claimtrail.operators.joins import count_rows_per_key, lookup
from claimtrail.operators.rows import first_per_key, union_by_name
from claimtrail.session import materialize

# Placeholder for any single character. The compared texts must not contain it.
_WILDCARD = "?"

# Two texts with similarity s collide in a band of n hashes with probability s ** n. Short bands
# give recall for isolated matches; long bands separate close matches from many weakly similar ones.
SIGNATURE_HASHES = 96
BAND_LENGTHS = (3,) * 16 + (5,) * 48


def find_pairs_within_one_edit(texts: DataFrame, partners: DataFrame) -> DataFrame:
    """Return all text-partner pairs with a Levenshtein `distance` of 0 or 1.

    Each partner is indexed by its own value and by every variant with one character replaced by a
    wildcard. Each text probes that index with its wildcard substitutions, wildcard insertions and
    single-character deletions. Only true matches share a variant, and a variant maps to at most one
    partner per letter of the alphabet. Variants and texts are shuffled as hashes, so candidate
    pairs are verified at the end. Additional columns of `partners` are preserved.
    """
    text, partner = F.col("text"), F.col("partner")
    texts = texts.withColumn("text_id", F.xxhash64(text))
    partners = partners.withColumn("partner_id", F.xxhash64(partner))
    index_keys = F.concat(
        F.array("partner_id"), _edit_hashes(partner, _WILDCARD, replacing=1)
    )
    probe_keys = F.concat(
        _edit_hashes(text, _WILDCARD, replacing=1),
        _edit_hashes(text, _WILDCARD, replacing=0),
        F.array_distinct(_edit_hashes(text, "", replacing=1)),
    )
    candidates = texts.select("text_id", F.explode(probe_keys).alias("form")).join(
        partners.select("partner_id", F.explode(index_keys).alias("form")).hint(
            "merge"
        ),
        "form",
    )
    return (
        _join_candidate_rows(candidates, texts, partners)
        .withColumn("distance", F.levenshtein(text, partner, threshold=1))
        .filter(F.col("distance") >= 0)
    )


def find_similar_texts(
    texts: DataFrame, partners: DataFrame, threshold: float
) -> DataFrame:
    """Return one partner for each text that has a match with `similarity` of at least `threshold`.

    `threshold` must be positive. Trigram Jaccard similarity is verified for each pair. The small
    candidate set from `generate_minhash_candidates` covers most texts that have a match; the
    remaining texts fall back to the exhaustive `generate_prefix_filter_candidates`.
    """
    minhash_matches = materialize(
        _select_best_matches(generate_minhash_candidates(texts, partners), threshold)
    )
    unmatched = texts.join(minhash_matches, "text", "left_anti")
    return union_by_name(
        minhash_matches,
        _select_best_matches(
            generate_prefix_filter_candidates(unmatched, partners, threshold), threshold
        ),
    )


def generate_minhash_candidates(texts: DataFrame, partners: DataFrame) -> DataFrame:
    """Pair each text with one partner from each of its MinHash LSH buckets, at most one per band.

    Each bucket is represented by its partner with the fewest trigrams, which limits how many can be
    missing from a text.
    """
    texts = _build_trigram_sets(texts, "text")
    partners = _build_trigram_sets(partners, "partner")
    order_by = ["size", F.xxhash64("bucket", "partner_id")]
    representatives = first_per_key(
        _assign_lsh_buckets(partners, "partner"), ["bucket"], order_by
    ).drop("size")
    candidates = lookup(
        _assign_lsh_buckets(texts, "text"),
        representatives.hint("merge"),
        ["bucket"],
        "inner",
    )
    return _join_candidate_rows(candidates, texts, partners)


def generate_prefix_filter_candidates(
    texts: DataFrame, partners: DataFrame, threshold: float
) -> DataFrame:
    """Return a superset of the pairs that meet `threshold`, using prefix and positional filtering.

    With trigrams ordered rarest first, the overlap of two texts is bounded by the shorter suffix
    starting at their first shared trigram. The bound is checked once per trigram, partner size and
    position, so whole groups of dissimilar partners are pruned without enumerating their pairs.
    """
    texts = _build_trigram_sets(texts, "text")
    partners = _build_trigram_sets(partners, "partner")
    gram_counts = count_rows_per_key(
        partners.select(F.explode("partner_grams").alias("gram")), ["gram"]
    )
    prefix_index = materialize(
        _select_prefix_trigrams(partners, "partner", gram_counts, threshold)
    )
    group_keys = ["gram", "partner_size", "partner_left"]
    groups = prefix_index.select(*group_keys).distinct().hint("merge")
    probes = lookup(
        _select_prefix_trigrams(texts, "text", gram_counts, threshold),
        groups,
        ["gram"],
        "inner",
    )
    max_overlap = F.least("text_left", "partner_left")
    max_similarity = _jaccard(max_overlap, F.col("text_size"), F.col("partner_size"))
    candidates = lookup(
        probes.filter(max_similarity >= threshold),
        prefix_index.hint("merge"),
        group_keys,
        "inner",
    )
    return _join_candidate_rows(candidates, texts, partners)


def _select_best_matches(pairs: DataFrame, threshold: float) -> DataFrame:
    """Return each text's most similar partner in `pairs`, if it meets `threshold`."""
    overlap = F.size(F.array_intersect("text_grams", "partner_grams"))
    similarity = _jaccard(overlap, F.size("text_grams"), F.size("partner_grams"))
    scored = pairs.select("text", "partner", similarity.alias("similarity"))
    best_matches = first_per_key(scored, ["text"], [-F.col("similarity"), "partner"])
    return best_matches.filter(F.col("similarity") >= threshold)


def _jaccard(overlap: Column, size: Column, other_size: Column) -> Column:
    return overlap / (size + other_size - overlap)


def _select_prefix_trigrams(
    trigram_sets: DataFrame, side: str, gram_counts: DataFrame, threshold: float
) -> DataFrame:
    """Return each `gram` in a text's prefix, with the length of the suffix starting at it.

    The prefix contains the trigrams that could be the first one shared with a similar text.
    """
    id_col, size_col, suffix_size_col, grams_col = [
        f"{side}_{name}" for name in ("id", "size", "left", "grams")
    ]
    exploded = trigram_sets.select(
        id_col, F.size(grams_col).alias(size_col), F.explode(grams_col).alias("gram")
    )
    position = F.row_number().over(Window.partitionBy(id_col).orderBy("count", "gram"))
    return (
        lookup(exploded, gram_counts.hint("merge"), ["gram"])
        .select(
            id_col,
            "gram",
            size_col,
            (F.col(size_col) - position + 1).alias(suffix_size_col),
        )
        .filter(F.col(suffix_size_col) / F.col(size_col) >= threshold)
    )


def _join_candidate_rows(
    candidates: DataFrame, texts: DataFrame, partners: DataFrame
) -> DataFrame:
    """Deduplicate (`text_id`, `partner_id`) pairs and join them back to their source rows."""
    id_pairs = candidates.select("text_id", "partner_id").distinct()
    with_partners = lookup(id_pairs, partners, ["partner_id"], "inner")
    return lookup(with_partners, texts, ["text_id"], "inner").drop(*id_pairs.columns)


def _edit_hashes(text: Column, replacement: str, replacing: int) -> Column:
    """Hash `text` with `replacement` substituted for `replacing` characters, once per position."""
    positions = F.sequence(
        F.lit(1), F.greatest(F.length(text) + 1 - replacing, F.lit(1))
    )
    replacement_lit = F.lit(replacement)
    return F.transform(
        positions,
        lambda pos: F.xxhash64(F.overlay(text, replacement_lit, pos, replacing)),
    )


def _build_trigram_sets(df: DataFrame, side: str) -> DataFrame:
    """Return each text with a hash ID and hashed trigrams, which keep candidate pair rows narrow."""
    trigram_sets = df.filter(F.length(side) >= 3).select(
        side,
        F.xxhash64(side).alias(f"{side}_id"),
        F.transform(trigrams(side), lambda gram: F.xxhash64(gram)).alias(
            f"{side}_grams"
        ),
    )
    return materialize(trigram_sets)


def _assign_lsh_buckets(trigram_sets: DataFrame, side: str) -> DataFrame:
    """Return one row per text and LSH band. Bands are fixed samples of one MinHash signature."""
    rng = random.Random(0)
    bands = [rng.sample(range(SIGNATURE_HASHES), length) for length in BAND_LENGTHS]
    band_hashes = ", ".join(
        f"xxhash64({', '.join(f'minima[{n}]' for n in band)})" for band in bands
    )
    grams = F.col(f"{side}_grams")
    signature = F.transform(
        F.sequence(F.lit(1), F.lit(SIGNATURE_HASHES)),
        lambda seed: F.array_min(
            F.transform(grams, lambda gram: F.xxhash64(seed, gram))
        ),
    )
    with_signatures = trigram_sets.select(
        f"{side}_id", F.size(grams).alias("size"), signature.alias("minima")
    )
    return with_signatures.selectExpr(
        f"{side}_id", "size", f"explode(array({band_hashes})) AS bucket"
    )
