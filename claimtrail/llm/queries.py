"""Queries that run each operator on a corpus folder, replacing texts and token ids with hashes.

The hashes allow two runs to be compared without storing a second copy of the corpus. Call the
operators directly to get the full texts, spans and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtrail.llm import html_extraction, pii
from claimtrail.llm.corpus import Corpus, is_held_out, tokenise_for_training
from claimtrail.llm.decontamination import decontaminate
from claimtrail.llm.neighbours import nearest_neighbours
from claimtrail.llm.packing import pack_pieces
from claimtrail.llm.quality import fit_quality, score_quality
from claimtrail.llm.simhash import group_near_duplicates
from claimtrail.llm.substring_dedup import remove_repeated_passages
from claimtrail.llm.suffix_dedup import remove_repeated_bytes
from claimtrail.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules

URL_RULES = (
    UrlRule(ALLOW, "org/"),
    UrlRule(BLOCK, "example.org/es/"),
    UrlRule(BLOCK, "example.org/en/1"),
    UrlRule(ALLOW, "com/fr/"),
    UrlRule(BLOCK, "com/de/"),
)
QUERY_EVERY = 50


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's verdict and matching rule in `URL_RULES`; unmatched pages are allowed."""
    verdicts = apply_url_rules(Corpus(spark, folder).pages, URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words removed from each document by deduplicating 20-word passages."""
    deduplicated = remove_repeated_passages(_read_texts(spark, folder))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality, using trusted documents outside the `held_out` third as positives."""
    corpus = Corpus(spark, folder)
    scored = score_quality(
        corpus.documents, fit_quality(corpus.documents, corpus.trusted)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    pieces = tokenise_for_training(Corpus(spark, folder).documents)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's entity counts by kind, entity span hash and serialised spans."""

    def serialise_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    entity_spans = F.filter("spans", lambda span: span["kind"] != pii.TERM)
    return pii.sanitise(_read_texts(spark, folder)).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in pii.ENTITY_PATTERNS],
        F.sha2(serialise_spans(entity_spans), 256).alias("base_sha256"),
        serialise_spans(F.col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 5 nearest neighbours of each embedding whose id is a multiple of `QUERY_EVERY`."""
    embeddings = Corpus(spark, folder).embeddings
    return nearest_neighbours(
        embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0), embeddings
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes removed from each document by deduplicating 100-byte substrings."""
    return remove_repeated_bytes(_read_texts(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word count and matched items."""
    corpus = Corpus(spark, folder)
    return decontaminate(corpus.documents, corpus.benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text with a model trained on labels derived from markup."""
    pages = Corpus(spark, folder).pages
    labelled = html_extraction.label_by_markup(html_extraction.training_sample(pages))
    extracted = html_extraction.extract_main_text(
        pages, html_extraction.fit_extractor(labelled)
    )
    n_chars = F.length("text").cast("long")
    return extracted.select("page_id", "url", "text", n_chars.alias("n_chars"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the lowest id in its near-duplicate group."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    grouped = group_near_duplicates(_read_texts(spark, folder))
    return grouped.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return Corpus(spark, folder).documents.select("doc_id", "text")
