"""Mask personal data, and the terms that would give it away again. Built-in functions only.

Patterns find the protected entities: e-mail and IP addresses, card and phone numbers. Masking them
is not enough if a surname or customer number occurs almost only with one of them. Following
Sánchez and Batet (JASIST 2016), the corpus says how much: a term discloses the share
PMI(entity; term) / IC(entity) of the entity's information content, which is 1 if every document
with the term also holds the entity. A term over the threshold is generalised to its first
characters, or removed if even those are over it.

An entity and a term occur together if one document holds both, however far apart. All counts cover
the whole corpus, and a pair goes uncounted only if the totals of its entity and its term already
rule it out. A text is shuffled only if it may hold an entity.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtrail.llm.frames import wrap_with_doc_key, materialize_table, unwrap_rows
from claimtrail.operators.joins import (
    having_match,
    count_rows_per_key,
    lookup,
    salted_lookup,
)
from claimtrail.operators.rows import union_by_name

TERM = "term"
REDACTION_MARKER = "[REDACTED]"

# The patterns of the protected entities, in the order that settles ties. Their look-behinds and
# possessive repeats change no match, but keep a long run of letters or digits from taking quadratic
# time or overflowing the stack.
ENTITY_PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# A quick test that every text with an entity passes: an at sign, four dotted numbers, nine digits.
_PREFILTER_PATTERN = r"@|[0-9](?:\.[0-9]++\.[0-9]++\.[0-9]|(?:[ ().-]*+[0-9]){8})"
_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class DisclosurePolicy:
    """When a term gives an entity away, and what is left of it then."""

    # The share of an entity's information content from which a term may not stay.
    threshold: float = 0.9
    # The documents that must hold both a term and an entity before that counts as evidence.
    min_documents: int = 2
    # The characters that a generalised term keeps.
    stem_length: int = 3


def sanitise(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Add the `spans` of personal data in each text, and the `sanitised_text` without them.

    A span has a `kind` (a key of `ENTITY_PATTERNS`, or `term`), `start` and `end` in code points,
    and its `replacement`. Spans are ordered by start and then kind, and those of different kinds
    may overlap. A revealing term is replaced throughout each document that holds its entity.

    A text without entities, null included, has no spans and is left as it is. Repeated rows count
    as one document, so they neither reveal a term nor hide one.
    """
    texts = wrap_with_doc_key(documents)
    is_suspect = F.col("text").rlike(_PREFILTER_PATTERN)
    suspects = texts.filter(is_suspect)
    entities = materialize_table(_detect_entities(suspects))
    revealing = _find_disclosing_terms(texts, entities, policy)
    spans = materialize_table(
        _collect_sorted_spans(_find_pii_spans(suspects, entities, revealing))
    )

    def shown(span: Column) -> Column:
        names = ("kind", "start", "end", "replacement")
        return F.struct(*[span[name].alias(name) for name in names])

    rows = union_by_name(lookup(suspects, spans, ["doc"]), texts.filter(~is_suspect))
    rows = rows.withColumn("bytes", F.col("row.text").cast("binary"))
    rewritten = _replace_spans(F.col("bytes"), F.col("spans"))
    return unwrap_rows(
        rows,
        spans=F.coalesce(F.transform("spans", shown), F.array()),
        sanitised_text=F.when(F.isnull("spans"), F.col("row.text")).otherwise(
            rewritten
        ),
    )


def find_disclosing_terms(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """For review: each `term` that gives an `entity` away, its `disclosure` and `replacement`.

    A term that the entity's documents hold only inside entities goes with those, and is not listed.
    """
    texts = wrap_with_doc_key(documents)
    entities = materialize_table(_detect_entities(texts))
    revealing = _find_disclosing_terms(texts, entities, policy)
    replaced = _find_pii_spans(texts, entities, revealing).filter(F.col("kind") == TERM)
    listed = having_match(
        _disclosing_terms_per_document(revealing, entities), replaced, ["doc", "term"]
    )
    return listed.select(*revealing.columns).distinct()


def _detect_entities(texts: DataFrame) -> DataFrame:
    """The spans of valid matches, each with its normalised `entity`."""
    searches = [
        F.struct(
            F.lit(kind).alias("kind"), _extract_matches(F.lit(pattern)).alias("matches")
        )
        for kind, pattern in ENTITY_PATTERNS.items()
    ]
    kind, match = F.col("kind"), F.col("match")
    digits = F.regexp_replace(match, "[^0-9]", "")
    is_valid = (
        F.when(kind == "ip", F.forall(F.split(match, r"\."), _is_octet))
        .when(
            kind == "card",
            F.when(F.length(digits).between(12, 19), _passes_luhn(digits)),
        )
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )
    value = F.when(kind.isin("card", "phone"), digits).otherwise(F.lower(match))
    located = _locate_matches(
        texts.select("doc", F.inline(F.array(*searches))),
        entity=F.when(is_valid, F.concat_ws(":", kind, value)),
    )
    placeholder = F.concat(F.lit("["), F.upper(kind), F.lit("]"))
    return located.filter(F.isnotnull("entity")).withColumn("replacement", placeholder)


def _find_disclosing_terms(
    texts: DataFrame, entities: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    weighted, document_count = _weight_texts(texts)
    counted = _count_cooccurrences(
        texts, weighted, _get_entity_mentions(entities, document_count, policy), policy
    )

    information = -F.log2(F.col("with_entity") / max(document_count, 1))
    mutual_information = information + F.log2(F.col("with_both") / F.col("with_term"))
    disclosure = F.try_divide(mutual_information, information).alias("disclosure")
    risky = materialize_table(
        counted.select("entity", "term", disclosure).filter(
            F.col("disclosure") >= policy.threshold
        )
    )
    term = F.col("term")
    risky_stems = risky.select(
        "entity", term.alias("stem"), F.lit(True).alias("stem_reveals")
    )
    can_generalise = F.isnull("stem_reveals") & (F.length(term) > policy.stem_length)
    replacement = F.when(can_generalise, F.col("stem")).otherwise(REDACTION_MARKER)
    return (
        risky.filter(~term.endswith("*"))
        .withColumn("stem", _stem(term, policy.stem_length))
        .join(risky_stems, ["entity", "stem"], "left")
        .select("entity", "term", "disclosure", replacement.alias("replacement"))
    )


def _get_entity_mentions(
    entities: DataFrame, document_count: int, policy: DisclosurePolicy
) -> DataFrame:
    """Each distinct `doc` and `entity`, with the number of documents `with_entity`.

    A term in more than `term_limit` documents would stay below the threshold even if all the
    entity's documents held it.
    """
    mentions = entities.select("doc", "entity").distinct()
    with_entity = F.col("count")
    sizes = materialize_table(
        count_rows_per_key(mentions, ["entity"]).filter(
            with_entity >= policy.min_documents
        )
    )
    limit = F.ceil(
        with_entity * F.pow(document_count / with_entity, 1.0 - policy.threshold)
    )
    counted = salted_lookup(mentions, sizes, ["entity"], "inner", sizes=sizes)
    return materialize_table(
        counted.select(
            "doc", "entity", with_entity.alias("with_entity"), limit.alias("term_limit")
        )
    )


def _count_cooccurrences(
    texts: DataFrame, weighted: DataFrame, mentions: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """The documents `with_entity`, `with_term` and `with_both`, for pairs that could be risky."""

    def with_stems(terms: Column) -> Column:
        stems = F.transform(terms, lambda term: _stem(term, policy.stem_length))
        return F.array_union(terms, stems)

    each_term = F.explode(
        _evaluate_once(_extract_terms(F.col("text")), with_stems)
    ).alias("term")
    highest_limit = mentions.agg(F.max("term_limit")).first()[0] or 0
    sizes = materialize_table(
        weighted.select("weight", each_term)
        .groupBy("term")
        .agg(F.round(F.sum("weight")).alias("count"))
        .filter(F.col("count").between(policy.min_documents, highest_limit))
    )
    in_reach = F.col("with_term") <= F.col("term_limit")
    limits = mentions.groupBy("doc").agg(F.max("term_limit").alias("term_limit"))
    terms = _join_texts(limits, texts).select("doc", "term_limit", each_term)
    terms = materialize_table(
        salted_lookup(terms, sizes, ["term"], "inner", sizes=sizes)
        .withColumnRenamed("count", "with_term")
        .filter(in_reach)
        .drop("term_limit")
    )
    return (
        salted_lookup(terms, mentions, ["doc"], "inner")
        .filter(in_reach)
        .groupBy("entity", "term", "with_entity", "with_term")
        .agg(F.count("*").alias("with_both"))
        .filter(F.col("with_both") >= policy.min_documents)
    )


def _join_texts(chosen: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the `text`, once, to each `chosen` document. All of them must hold an entity."""
    suspects = texts.select("doc", "text").filter(
        F.col("text").rlike(_PREFILTER_PATTERN)
    )
    return suspects.distinct().join(chosen, "doc")


def _weight_texts(texts: DataFrame) -> tuple[DataFrame, int]:
    """Each `text` with a `weight` that sums to one per document, and the number of documents.

    Dropping repeated rows instead would shuffle every text, however few of them repeat.
    """
    repeated = materialize_table(
        count_rows_per_key(texts, ["doc"]).filter(F.col("count") > 1)
    )
    surplus = repeated.agg(F.sum(F.col("count") - 1)).first()[0] or 0
    counted = salted_lookup(
        texts.select("doc", "text"), repeated, ["doc"], sizes=repeated
    )
    weight = 1 / F.coalesce("count", F.lit(1))
    return counted.select("text", weight.alias("weight")), texts.count() - surplus


def _disclosing_terms_per_document(
    revealing: DataFrame, entities: DataFrame
) -> DataFrame:
    """The `revealing` terms of each entity, for each `doc` that holds the entity."""
    mentions = entities.select("doc", "entity").distinct()
    return salted_lookup(mentions, revealing, ["entity"], "inner")


def _find_term_spans(
    texts: DataFrame, entities: DataFrame, revealing: DataFrame
) -> DataFrame:
    """Every occurrence of a term in a document that holds an entity which it gives away.

    A long text can have thousands of such terms, so its words are joined with them, not searched.
    """
    strictest = F.max_by("replacement", F.col("replacement") == REDACTION_MARKER)
    wanted = materialize_table(
        _disclosing_terms_per_document(revealing, entities)
        .groupBy("doc", "term")
        .agg(strictest.alias("replacement"))
    )
    searches = _join_texts(wanted.select("doc").distinct(), texts).select(
        "doc",
        F.lit(TERM).alias("kind"),
        _extract_matches(F.lit(_TERM_PATTERN)).alias("matches"),
    )
    return _locate_matches(searches, term=F.lower("match")).join(
        wanted, ["doc", "term"]
    )


def _extract_matches(pattern: Column) -> Column:
    """Each `match` in `text`, with the text `before` it back to the previous match."""

    def with_gaps(found: Column) -> Column:
        def zipped(gaps: Column) -> Column:
            return F.transform(
                found,
                lambda match, nth: F.struct(
                    gaps[nth].alias("before"), match.alias("match")
                ),
            )

        return F.when(
            F.size(found) > 0, _evaluate_once(F.split("text", pattern), zipped)
        )

    return _evaluate_once(F.regexp_extract_all("text", pattern, 0), with_gaps)


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, however often `use` refers to it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def _locate_matches(searches: DataFrame, **details: Column) -> DataFrame:
    """One row for each of the `matches` of a `doc` and `kind`, with its place and `details`.

    Places are running sums of lengths: `start` and `end` in code points, `from` and `to` in bytes.
    """
    found = (
        searches.select(
            "doc", "kind", F.posexplode_outer("matches").alias("nth", "found")
        )
        .filter(F.isnotnull("nth"))
        .select("doc", "kind", "nth", "found.*")
        .select(
            "doc",
            "kind",
            "nth",
            F.length("match").alias("characters"),
            F.length("before").alias("characters_before"),
            F.octet_length("match").alias("bytes"),
            F.octet_length("before").alias("bytes_before"),
            *[column.alias(name) for name, column in details.items()],
        )
        .distinct()
    )
    so_far = Window.partitionBy("doc", "kind").orderBy("nth")
    end = F.sum(F.col("characters_before") + F.col("characters")).over(so_far)
    to = F.sum(F.col("bytes_before") + F.col("bytes")).over(so_far)
    return found.select(
        "doc",
        "kind",
        (end - F.col("characters")).alias("start"),
        end.alias("end"),
        (to - F.col("bytes")).alias("from"),
        to.alias("to"),
        *details,
    )


def _find_pii_spans(
    texts: DataFrame, entities: DataFrame, revealing: DataFrame
) -> DataFrame:
    """The spans of entities and of revealing terms, less the terms inside entities.

    A span's `covered` is the byte up to which the spans before it reach. A term that runs into an
    entity is removed, since its first characters could be the entity's.
    """
    earlier = Window.partitionBy("doc").orderBy("start", "precedence")
    reach = F.max("to").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    precedence = F.array_position(F.lit([*ENTITY_PATTERNS, TERM]), F.col("kind"))
    is_term = F.col("kind") == TERM
    overlaps = (F.col("from") < F.col("covered")) | (
        F.lead("from").over(earlier) < F.col("to")
    )
    replacement = F.when(is_term & overlaps, REDACTION_MARKER).otherwise(
        F.col("replacement")
    )
    return (
        union_by_name(entities, _find_term_spans(texts, entities, revealing))
        .withColumn("precedence", precedence)
        .withColumn("covered", F.coalesce(reach, F.lit(0)))
        .withColumn("replacement", replacement)
        .filter(~is_term | (F.col("to") > F.col("covered")))
    )


def _collect_sorted_spans(spans: DataFrame) -> DataFrame:
    """The `spans` of each `doc` in one array."""
    span = F.struct(
        "start", "precedence", "end", "kind", "replacement", "covered", "from", "to"
    )
    return spans.groupBy("doc").agg(F.sort_array(F.collect_list(span)).alias("spans"))


def _replace_spans(data: Column, spans: Column) -> Column:
    """Replace the spans in UTF-8 `data`; unlike text, bytes can be sliced without a scan."""

    def up_to_end_of(span: Column) -> Column:
        kept = F.substring(data, span["covered"] + 1, span["from"] - span["covered"])
        kept = F.when(span["from"] > span["covered"], kept.cast("string"))
        return F.concat_ws(
            "", kept, F.when(span["to"] > span["covered"], span["replacement"])
        )

    tail = F.substr(data, F.array_max(spans["to"]) + 1).cast("string")
    return F.concat_ws("", F.transform(spans, up_to_end_of), tail)


def _extract_terms(text: Column) -> Column:
    """Words are lowered one by one, as for spans: a Greek sigma's form depends on what follows."""
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0))
    return F.transform(words, lambda word: F.lower(word))


def _stem(term: Column, length: int) -> Column:
    return F.concat(F.substring(term, 1, length), F.lit("*"))


def _is_octet(digits: Column) -> Column:
    return F.coalesce(digits.try_cast("int") <= 255, F.lit(False))


def _passes_luhn(digits: Column) -> Column:
    def value(digit: Column, place: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(place % 2 == 1, doubled).otherwise(digit).cast("int")

    values = F.transform(F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), value)
    return F.aggregate(values, F.lit(0), lambda total, more: total + more) % 10 == 0
