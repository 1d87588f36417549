"""Helpers for building small test corpora. All texts, addresses and numbers are synthetic."""

import random

import pyarrow.parquet as pq

from tests.support.frames import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "ñandú 😀 \x00 a\u00a0b\u2028c",
    "İstanbul ΟΔΟΣ e\u0301",
]


def documents(spark, texts, n_partitions=3):
    """Create a documents DataFrame with sequential IDs from 0 and arbitrary row order."""
    return create_df(spark, list(enumerate(texts))[::-1], DOCUMENT_SCHEMA).repartition(
        n_partitions
    )


def generate_text(seed, n_words, vocab_size=5_000):
    """Generate random text. Texts with different seeds have no long passage in common."""
    rng = random.Random(seed)
    return " ".join(_word(rng.randrange(vocab_size)) for _ in range(n_words))


def generate_overlapping_texts(seed, n_texts, vocab_size=5_000):
    """Generate texts from overlapping slices of shared passages, with random words in between."""
    rng = random.Random(seed)
    passages = [generate_text(f"{seed} {i}", 70, vocab_size).split() for i in range(3)]

    def sample_segment():
        start = rng.randrange(45)
        excerpt = rng.choice(passages)[start : start + rng.randrange(5, 60)]
        return (
            excerpt + generate_text(rng.random(), rng.randrange(3), vocab_size).split()
        )

    def build_text():
        words = [word for _ in range(rng.randrange(1, 5)) for word in sample_segment()]
        return "".join(
            word + rng.choices([" ", "\n", " \t"], [60, 1, 1])[0] for word in words
        )

    return [build_text() for _ in range(n_texts)]


def collect_by_id(df, *columns, key="doc_id"):
    """Collect a dict mapping each unique `key` to a tuple of `columns` (a scalar if only one)."""
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def read_column_by_key(folder, table, key, column):
    """Read a Parquet table in `folder` into a dict mapping `key` to `column`."""
    columns = pq.read_table(f"{folder}/{table}.parquet").to_pydict()
    return dict(zip(columns[key], columns[column]))


def _word(word_id):
    syllables = ["ba", "ñe", "li", "ko", "mu", "ré", "ta", "son", "vi", "de"]
    return "".join(syllables[int(digit)] for digit in str(word_id))
