"""Access to a text corpus folder, and settings shared by the corpus queries and pipeline."""

import os
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtrail.llm.tokenising import token_pieces
from claimtrail.session import use_small_batches
from claimtrail.sources.tables import TableFolder

# This tokenizer drops whitespace, so it can be applied word by word.
TOKENIZER = "word_bpe_49k.json"


class Corpus:
    """Lazily loads the corpus tables, each stored as `<name>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        use_small_batches(spark)
        self._tables = TableFolder(spark, folder)

    @cached_property
    def documents(self) -> DataFrame:
        """Documents: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
        return self._tables.read("documents")

    @cached_property
    def pages(self) -> DataFrame:
        """Crawled pages: `page_id`, `url` and `html`."""
        return self._tables.read("pages")

    @cached_property
    def embeddings(self) -> DataFrame:
        """Embedding vectors: `vec_id` and `embedding`."""
        return self._tables.read("embeddings")

    @cached_property
    def benchmark(self) -> DataFrame:
        """Test items that must be excluded from the training data: `item_id` and `text`."""
        return self._tables.read("benchmark")

    @cached_property
    def trusted(self) -> DataFrame:
        """The `doc_id` of each document marked high quality in `labels`, excluding the holdout."""
        labels = self._tables.read("labels")
        return labels.filter((F.col("quality") == 1) & ~is_held_out()).select("doc_id")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the test holdout (a third of ids); false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def tokenise_for_training(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Run `token_pieces` with `TOKENIZER` from `tokenizer_folder` (default: `$TOKENIZER_DIR`)."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return token_pieces(documents, os.path.join(folder, TOKENIZER), by_word=True)
