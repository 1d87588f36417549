"""Cleaning and comparison of manually entered text."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimtrail.functions import ColumnLike, as_column

# The code points with Unicode's White_Space property.
_WHITE_SPACE = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

# Strings that represent null in extracts and spreadsheets.
NULL_STRINGS = frozenset({"", "nan", "NaN", "NA", "N/A", "#N/A", "NULL", "null"})


def strip_text(text: ColumnLike) -> Column:
    """Strip surrounding whitespace, including the tabs and no-break spaces that `trim` leaves."""
    return F.btrim(text, F.lit("".join(map(chr, _WHITE_SPACE))))


def clean_reference(text: ColumnLike) -> Column:
    """Remove hyphens, which the tracking sheet and the ledger place differently."""
    return F.replace(text, F.lit("-"), F.lit(""))


def location_label(location_id: ColumnLike, name: ColumnLike) -> Column:
    """Build a label such as '101 - Norte'. Return null if either input is null."""
    return F.concat(location_id, F.lit(" - "), name)


def translate_value(text: ColumnLike, mapping: Mapping[str, str]) -> Column:
    """Look up `text` in `mapping`, returning null if there is no exact match."""
    map_literals = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.try_element_at(F.create_map(*map_literals), as_column(text))


def differing_fields(
    left: ColumnLike, right: ColumnLike, fields: Sequence[str]
) -> Column:
    """Return the comma-separated names of struct fields that differ under null-safe equality."""
    left, right = as_column(left), as_column(right)
    return F.concat_ws(
        ",", *[F.when(~left[name].eqNullSafe(right[name]), name) for name in fields]
    )


def words(text: ColumnLike, min_length: int = 1) -> Column:
    """Tokenize text into lowercase words of at least `min_length` letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(rf"\p{{L}}{{{min_length},}}"), 0)


def letters_only(text: ColumnLike) -> Column:
    """Lowercase the text and remove all non-letter characters."""
    return F.regexp_replace(F.lower(text), r"\P{L}+", "")


def trigrams(text: ColumnLike) -> Column:
    """Extract the distinct character trigrams in a single pass over the text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?s)(?=(.{3}))."), 1))
