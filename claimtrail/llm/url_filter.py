"""Allow or block URLs using glob rules, matched in one pass by a bit-parallel automaton.

Each rule compiles to a sequence of one-bit states, and the sequences are packed into 64-bit words.
Each input byte shifts the active states by one and keeps those that accept the byte (Shift-And);
a `*` adds a self-loop to the preceding state. The cost per URL is its length times the number of
state words. Matching needs no backtracking and no shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtrail.llm.chunks import chunked_udf, flatten_to_bytes
from claimtrail.llm.frames import unwrap_rows, wrapped

ALLOW, BLOCK = "allow", "block"

# Separates host and path in a canonical URL; neither can contain this character.
_BOUNDARY_MARKER = "#"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# State budget in 64-bit words, which limits how many URLs a task matches at once.
_STATE_WORDS = 1 << 20


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs matching `pattern`, a host and path such as `example.org/a`.

    Matches the host and its subdomains, and treats the path as a prefix. `*` matches any number of
    characters and `?` exactly one, within the host or the path. A trailing `$` anchors the path.
    """

    verdict: str
    pattern: str

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}."
            )

    @property
    def glob(self) -> bytes:
        """The pattern as a glob that matches a full canonical URL."""
        host, slash, path = self.pattern.encode().partition(b"/")
        path = path[:-1] if path.endswith(b"$") else path + b"*"
        return b"*." + host.lower() + _BOUNDARY_MARKER.encode() + slash + path


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add the `host`, `path`, matching `rule` and `verdict` for each `url`.

    The host follows the first `://` and has A-Z lower-cased; the path excludes the query and
    fragment. Both are empty if the URL is null or has no `://`. The longest matching pattern takes
    precedence, with ties going to block rules. If none matches, `rule` is null and the verdict is
    `default`. Rows are evaluated independently, with no limit on URL length.
    """
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.pattern), rule.verdict != BLOCK)
    )
    automaton = ShiftAnd([rule.glob for rule in ranked_rules])
    url = F.coalesce("row.url", F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    canonical_url = F.concat(F.lit("."), "host", F.lit(_BOUNDARY_MARKER), "path")
    match_results = (
        wrapped(pages)
        .withColumns({"host": host, "path": path})
        .withColumn("winner", chunked_udf(automaton.first_match, "long")(canonical_url))
    )

    def get_matched_value(values: list[str]) -> Column:
        return F.get(F.lit(values).cast("array<string>"), F.col("winner").cast("int"))

    return unwrap_rows(
        match_results,
        host=F.col("host"),
        path=F.col("path"),
        rule=get_matched_value([rule.pattern for rule in ranked_rules]),
        verdict=F.coalesce(
            get_matched_value([rule.verdict for rule in ranked_rules]), F.lit(default)
        ),
    )


class ShiftAnd:
    """A Shift-And automaton that matches a list of globs using precomputed bitmasks."""

    def __init__(self, globs: Sequence[bytes]):
        state_counts = [1 + len(glob) - glob.count(b"*") for glob in globs]
        self._words = sum(state_counts) // 64 + 1
        self._last_states = np.cumsum(state_counts, dtype=np.int64) - 1
        self._enter, self._stay = np.zeros((2, 256, self._words), np.uint64)
        self._initial, self._final = np.zeros((2, self._words), np.uint64)

        byte_values = np.arange(256)
        matches_wildcard = byte_values != ord(_BOUNDARY_MARKER)
        is_continuation = byte_values >> 6 == 0b10
        state = 0
        for glob in globs:
            # No transition enters an initial state, so bits cannot carry over from the previous glob.
            self._initial[state // 64] |= _state_mask(state)
            for byte in glob:
                if byte == ord("*"):
                    self._stay[matches_wildcard, state // 64] |= _state_mask(state)
                    continue
                state += 1
                if byte == ord("?"):
                    self._enter[
                        matches_wildcard & ~is_continuation, state // 64
                    ] |= _state_mask(state)
                    self._stay[is_continuation, state // 64] |= _state_mask(state)
                else:
                    self._enter[byte, state // 64] |= _state_mask(state)
            self._final[state // 64] |= _state_mask(state)
            state += 1

    def first_match(self, texts: pa.Array) -> pa.Array:
        """Return the index of the first glob that fully matches each text, or null if none does."""
        data, offsets = flatten_to_bytes(texts)
        lengths = np.diff(offsets)
        by_length = np.argsort(lengths)
        match_indices = np.full(len(texts), -1)
        batch_size = max(1, _STATE_WORDS // self._words)
        for start in range(0, len(texts), batch_size):
            rows = by_length[start : start + batch_size]
            accepted = self._run(data, offsets[rows], lengths[rows]) & self._final
            word_index = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(rows)), word_index]
            state = 64 * word_index + np.bitwise_count(~bits & (bits - 1))
            match_indices[rows] = np.where(
                bits != 0, np.searchsorted(self._last_states, state), -1
            )
        return pa.array(match_indices, mask=match_indices < 0)

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the active states after each text. Texts must be sorted by ascending length."""
        states = np.tile(self._initial, (len(starts), 1))
        finished_counts = np.searchsorted(lengths, np.arange(lengths[-1]), "right")
        for position, num_finished in enumerate(finished_counts.tolist()):
            active = states[num_finished:]
            byte = data[starts[num_finished:] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            active[:] = (shifted & self._enter[byte]) | (active & self._stay[byte])
        return states


def _state_mask(state: int) -> np.uint64:
    return np.uint64(1 << state % 64)
