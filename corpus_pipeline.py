"""Pipeline that transforms raw documents into packed training sequences.

The stages are quality filtering, near-duplicate removal, benchmark decontamination, PII masking,
and tokenisation with packing. Each stage consumes the full output of the previous one. Outputs are
written as Parquet to `spark.checkpoint.dir`, so executor loss never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtrail.llm.corpus import Corpus, tokenise_for_training
from claimtrail.llm.decontamination import remove_benchmark_passages
from claimtrail.llm.frames import materialize_table, unwrap_rows, wrapped
from claimtrail.llm.packing import pack_pieces
from claimtrail.llm.pii import sanitise
from claimtrail.llm.quality import fit_quality, score_quality
from claimtrail.llm.simhash import drop_near_duplicates
from claimtrail.session import use_small_batches


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or empty text.

    The classifier is trained on the corpus in `sf_dir`, because its labels refer to that corpus.
    """
    corpus = Corpus(spark, sf_dir)
    scored = score_quality(
        _wrap_original_rows(docs), fit_quality(corpus.documents, corpus.trusted)
    )
    return _restore_rows_with_text(scored.filter(F.col("predicted") == 1), "text")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that are left empty or still contaminated."""
    cleaned = remove_benchmark_passages(
        _wrap_original_rows(docs), Corpus(spark, sf_dir).benchmark
    )
    return _restore_rows_with_text(cleaned, "clean_text")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it, without dropping any rows."""
    return _restore_rows_with_text(
        sanitise(_wrap_original_rows(docs)), "sanitised_text"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed document piece with its token `ids`, `sequence_id` and `offset`."""
    use_small_batches(spark)
    return pack_pieces(
        tokenise_for_training(docs).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the documents in `sf_dir`."""
    docs = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs


def _wrap_original_rows(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and a `row` struct that protects input columns from name collisions.

    The struct's `text` field is set to null to avoid shuffling and storing a second copy.
    """
    row_without_text = F.col("row").withField("text", F.lit(None).cast("string"))
    return wrapped(docs).select("row.doc_id", "row.text", row_without_text.alias("row"))


def _restore_rows_with_text(df: DataFrame, text_column: str) -> DataFrame:
    """Restore the original rows with `text_column` as text, recomputing `n_chars` if it changed."""
    text, row = F.col(text_column), F.col("row")
    updated_row = row.withField("text", text)
    if "n_chars" in df.schema["row"].dataType.names:
        n_chars = F.when(text.eqNullSafe(F.col("text")), row["n_chars"]).otherwise(
            F.length(text)
        )
        updated_row = updated_row.withField("n_chars", n_chars)
    return unwrap_rows(df.select(updated_row.alias("row")))
