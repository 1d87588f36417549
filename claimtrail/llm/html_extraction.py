"""Extract the main text of web pages with a tree-structured model of their DOM.

The model has a few dozen parameters and is trained on a bounded sample of labelled pages.
Inference is a single pass over the pages with no shuffle. When manual labels are unavailable,
labels can be derived from semantic markup.
"""

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtrail.llm import tree_model
from claimtrail.llm.chunks import chunked_udf
from claimtrail.llm.frames import unwrap_rows, wrapped
from claimtrail.llm.page_features import FEATURES, Page
from claimtrail.llm.tree_model import CONTENT, Forest, TreeModel

TRAINING_PAGES = 400
TRAINING_PAGE_BYTES = 128 << 10
RIDGE = 0.01

_IN_LANDMARK = FEATURES.index("in_landmark")
_BESIDE_LANDMARK = FEATURES.index("beside_landmark")


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Add a `text` column with the `html` blocks classified as content, in document order.

    A block is content if its predicted probability exceeds 0.5. Character references are decoded,
    whitespace and line breaks within a block collapse to one space, and blocks are separated by a
    blank line. Null, empty and boilerplate-only pages yield an empty string. Each row is parsed
    independently and in full, even if its markup is malformed.
    """
    extract_udf = chunked_udf(partial(_extract_main_texts, model=model), "string")
    return unwrap_rows(wrapped(pages), text=extract_udf("row.html"))


def training_sample(
    pages: DataFrame,
    max_pages: int = TRAINING_PAGES,
    max_page_bytes: int = TRAINING_PAGE_BYTES,
) -> DataFrame:
    """Return a deterministic sample of up to `max_pages` pages of at most `max_page_bytes` each.

    Selects the pages with the lowest hash of `page_id` and `html`. A hash threshold filters rows
    at scan time, so the number of rows emitted does not grow with the number of tasks.
    """
    hash_fraction = F.pmod(F.xxhash64("page_id", "html"), F.lit(1 << 62)) / (1 << 62)
    is_sampled = hash_fraction < 2 * max_pages / max(pages.count(), 1)
    eligible_df = pages.filter(is_sampled & (F.octet_length("html") <= max_page_bytes))
    return eligible_df.orderBy(hash_fraction).limit(max_pages)


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Add `main_text`: the non-boilerplate text in `article` or `main` elements, or null if none."""
    return unwrap_rows(
        wrapped(pages),
        main_text=chunked_udf(_extract_texts_by_markup, "string")("row.html"),
    )


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = TRAINING_PAGES, ridge: float = RIDGE
) -> TreeModel:
    """Train on the `html` and `main_text` of up to `max_pages` pages; see `training_sample`.

    A text block is labelled as content if it equals a block of `main_text`; pages with a null
    label are skipped. Each page is augmented with a copy whose landmark features are zeroed, so
    the model generalizes to pages without landmarks. Returns the prior if no page is labelled.
    """
    examples = labelled_pages.select("html", "main_text").limit(max_pages + 1).collect()
    if len(examples) > max_pages:
        raise ValueError(
            f"More than {max_pages} labelled pages; take a training_sample of them."
        )
    pages, is_content = [], []
    for html, main_text in examples:
        if main_text is not None:
            page, content_blocks = Page.parse(html), set(main_text.split("\n\n"))
            masked_features = page.features.copy()
            masked_features[:, [_IN_LANDMARK, _BESIDE_LANDMARK]] = 0
            pages += [page, replace(page, features=masked_features)]
            is_content += 2 * [text in content_blocks for text in page.texts]
    if not pages:
        return TreeModel.prior()
    return tree_model.fit(Forest.of(pages), np.array(is_content), ridge)


def _extract_main_texts(sources: pa.Array, model: TreeModel) -> pa.Array:
    pages = [Page.parse(html) for html in sources.to_pylist()]
    forest = Forest.of(pages)
    content_masks = np.split(
        model.infer(forest).marginals[:, CONTENT] > 0.5, forest.bounds[1:-1]
    )
    return pa.array(
        [page.join(mask) for page, mask in zip(pages, content_masks)], pa.string()
    )


def _extract_texts_by_markup(sources: pa.Array) -> pa.Array:
    pages = map(Page.parse, sources.to_pylist())
    landmark_texts = [page.join(page.features[:, _IN_LANDMARK] > 0) for page in pages]
    return pa.array([text or None for text in landmark_texts], pa.string())
