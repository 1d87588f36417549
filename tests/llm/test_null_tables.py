"""Test every query on a corpus where all columns except the IDs are null."""

import hashlib
import zlib

import pytest

from claimtrail.llm import queries
from tests.support.frames import create_df, collect_rows

EMPTY_SHA256 = hashlib.sha256().hexdigest()
SCHEMAS = {
    "documents": "doc_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int",
}
EXPECTED_RESULTS = {
    queries.url_verdicts: (
        "page_id bigint, host string, path string, rule string, verdict string",
        [(0, "", "", None, "allow")],
    ),
    queries.repeated_words: (
        "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
        [(0, 0, 0, EMPTY_SHA256)],
    ),
    queries.quality_scores: (
        "doc_id bigint, held_out boolean, score double, predicted int",
        [(0, zlib.crc32(b"0") % 3 == 1, 0, 0)],
    ),
    queries.packed_pieces: (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
        "sequence_id bigint, offset bigint",
        [(0, 0, 0, 1, zlib.crc32(bytes(4)), 0, 0)],
    ),
    queries.personal_data: (
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
        "base_sha256 string, spans string",
        [(0, 0, 0, 0, 0, EMPTY_SHA256, "")],
    ),
    queries.nearest_embeddings: (
        "query_id bigint, rank int, vec_id bigint, score double",
        [],
    ),
    queries.repeated_bytes: (
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
        [(0, 0, 0, 0, EMPTY_SHA256)],
    ),
    queries.benchmark_overlap: (
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
        "contaminated boolean",
        [(0, 0, 0, 0, EMPTY_SHA256, False)],
    ),
    queries.main_texts: (
        "page_id bigint, url string, text string, n_chars bigint",
        [(0, None, "", 0)],
    ),
    queries.near_duplicate_groups: (
        "doc_id bigint, fingerprint string, component_id bigint",
        [(0, "0" * 16, 0)],
    ),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("nulls")
    for name, schema in SCHEMAS.items():
        row = (0, *[None] * schema.count(","))
        create_df(spark, [row], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_query_returns_expected_schema_and_rows(spark, folder, query):
    result = query(spark, folder)
    assert (
        ", ".join(map(" ".join, result.dtypes)),
        collect_rows(result),
    ) == EXPECTED_RESULTS[query]
