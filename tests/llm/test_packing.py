"""Test tokenization against the plain tokenizer, and packing against sequential best-two-fit."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimtrail.llm import queries
from claimtrail.llm.corpus import TOKENIZER
from claimtrail.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from claimtrail.llm.tokenising import token_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_column_by_key,
)
from tests.support.frames import collect_multiset, create_df, collect_rows


def tokenizer_file(name=TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(texts, max_tokens, name=TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), max_tokens)):
            chunk = ids[start : start + max_tokens]
            yield doc_id, piece_index, start, len(chunk), chunk.tobytes()


def pack_sequentially(lengths, capacity):
    pending = sorted(lengths, reverse=True)
    while pending:
        packed = []
        for length in list(pending):
            if sum(packed) + length <= capacity:
                packed.append(length)
                pending.remove(length)
        free_space = capacity - sum(packed[:-1])
        if pairs := [
            pair
            for pair in combinations(pending, 2)
            if packed[-1] < sum(pair) <= free_space
        ]:
            best_pair = max(pairs, key=lambda pair: (sum(pair), pair[1]))
            pending = sorted(
                (Counter([*pending, packed.pop()]) - Counter(best_pair)).elements()
            )[::-1]
            packed += best_pair
        yield tuple(sorted(packed))


def sequence_fills(packed_df, capacity):
    token_counts = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == token_counts[sequence_id] and offset + length <= capacity
        token_counts[sequence_id] += length
    return list(token_counts.values())


@given(st.lists(st.integers(1, 20), max_size=60))
def test_packing_plan_matches_sequential_best_two_fit(lengths):
    layout_counts = Counter()
    for layout, repeats in best_two_fit(
        np.bincount(np.array(lengths, int), minlength=21)
    ):
        layout_counts[tuple(sorted(layout.elements()))] += repeats
    assert layout_counts == Counter(pack_sequentially(lengths, 20))


def test_pair_swap_reduces_sequence_count_with_duplicate_rows_and_null_ids(spark):
    # Greedy packing alone pairs the length-4 pieces and needs 700 sequences.
    rows = [
        (n % 7 or None, 0, length, "a", "b") for n, length in enumerate([4, 3, 3] * 600)
    ]
    pieces_df = create_df(
        spark, rows, "doc_id long, piece int, length long, lane string, offset string"
    )
    packed_df = pack_pieces(pieces_df, max_tokens=10)
    assert sequence_fills(packed_df, 10) == [10] * 600
    assert collect_multiset(packed_df, "doc_id", "length", "lane") == collect_multiset(
        pieces_df, "doc_id", "length", "lane"
    )
    assert collect_multiset(
        pack_pieces(pieces_df.repartition(5), max_tokens=10)
    ) == collect_multiset(packed_df)
    with pytest.raises(ValueError, match="600 pieces"):
        pack_pieces(pieces_df, max_tokens=3)


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_full_text_tokenization(spark, name, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        "IT'S 12,5<|endoftext|>x \u0301y \u00a0 \x1c z",
    ]
    texts += [generate_text(1, 30_000), "z" * 5_000, "\u2003"]
    pieces_df = token_pieces(
        documents(spark, texts), tokenizer_file(name), 64, by_word=by_word
    )
    assert collect_multiset(pieces_df) == Counter(
        expected_pieces(dict(enumerate(texts)), 64, name)
    )


def test_pieces_round_trip_through_assembled_sequences(spark):
    docs_df = documents(spark, [generate_text(seed, seed) for seed in range(40)])
    pieces_df = token_pieces(docs_df, tokenizer_file(), 64, by_word=True)
    restored = Counter(
        (
            piece.doc_id,
            piece.piece,
            row.ids[4 * piece.offset : 4 * (piece.offset + piece.length)],
        )
        for row in assemble_sequences(pack_pieces(pieces_df, 64)).collect()
        for piece in row.pieces
    )
    assert restored == collect_multiset(pieces_df, "doc_id", "piece", "ids")


def test_empty_table(spark):
    assert (
        pack_pieces(token_pieces(documents(spark, []), tokenizer_file())).collect()
        == []
    )


def test_query_packs_all_pieces_with_high_utilization(spark, sample_dir):
    packed_df = queries.packed_pieces(spark, sample_dir)
    expected = expected_pieces(
        read_column_by_key(sample_dir, "documents", "doc_id", "text"), 2048
    )
    assert collect_multiset(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == Counter((*metadata, zlib.crc32(ids)) for *metadata, ids in expected)
    token_counts = sequence_fills(packed_df, 2048)
    assert sum(token_counts) / (2048 * len(token_counts)) > 0.99
