"""Measure carrier rule coverage of free-text destinations and suggest additions to the rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtrail.functions.money import parse_money, total
from claimtrail.functions.rules import match_carrier, is_in_ledger, matches_rule
from claimtrail.functions.text import letters_only, words
from claimtrail.operators.joins import lookup
from claimtrail.operators.similarity import find_similar_texts
from claimtrail.plans.claims import filter_claim_lines
from claimtrail.plans.reconciliation import reconcile_totals
from claimtrail.session import materialize
from claimtrail.settings import ClaimSettings
from claimtrail.vocabulary import CARRIER_RULES, CarrierRule


def classify_destinations(
    lines: DataFrame, rules: Sequence[CarrierRule] = CARRIER_RULES
) -> DataFrame:
    """Map each distinct lower-cased destination to its carrier, evaluating rules once per value."""
    counts = lines.groupBy(F.lower("destination").alias("destination")).agg(
        F.count("*").alias("line_count")
    )
    return counts.select(
        "destination",
        match_carrier("destination", rules).alias("carrier"),
        "line_count",
    )


def rule_coverage(
    writeoffs: DataFrame, settings: ClaimSettings = ClaimSettings()
) -> DataFrame:
    """Summarize the claim lines each rule matches and those for which it takes precedence.

    Rule 0 represents unmatched lines. Lines are pre-aggregated by their set of matching rules,
    which has low cardinality.
    """
    rules = settings.carrier_rules
    rule_matches = [
        F.when(matches_rule("destination", rule), n) for n, rule in enumerate(rules, 1)
    ]
    by_rule_set = (
        filter_claim_lines(writeoffs, settings)
        .groupBy(F.array(*rule_matches).alias("matching"))
        .agg(F.count("*").alias("lines"), total(parse_money("cost")).alias("cost"))
    )
    winning_rule = F.coalesce(F.array_max("matching"), F.lit(0))
    matched_rule_numbers = F.when(winning_rule == 0, F.array(F.lit(0))).otherwise(
        F.array_compact("matching")
    )
    is_winner = F.col("rule_number") == F.col("winner")
    by_rule = (
        by_rule_set.select(
            "*",
            winning_rule.alias("winner"),
            F.explode(matched_rule_numbers).alias("rule_number"),
        )
        .groupBy("rule_number")
        .agg(
            F.sum("lines").alias("matched_lines"),
            F.sum(F.when(is_winner, F.col("lines"))).alias("won_lines"),
            total("cost", is_winner).alias("won_cost"),
            total("cost", ~is_winner).alias("lost_cost"),
        )
    )
    carrier_labels = F.lit([None, *[rule.carrier for rule in rules]])
    all_rules = writeoffs.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(carrier_labels).alias("rule_number", "carrier")
    )
    return all_rules.join(by_rule, "rule_number", "left").fillna(0)


def carrier_disagreements(
    claims: DataFrame,
    followups: DataFrame,
    rules: Sequence[CarrierRule] = CARRIER_RULES,
) -> DataFrame:
    """Summarize cost that was written off against one carrier but posted against another."""
    with_posted_carrier = followups.withColumn(
        "ledger_carrier", F.lower("ledger_carrier")
    ).withColumn("posted_carrier", match_carrier("ledger_carrier", rules))
    return (
        reconcile_totals(claims, with_posted_carrier, "carrier")
        .filter(is_in_ledger() & (F.col("carrier") != F.col("posted_carrier")))
        .groupBy("carrier", "posted_carrier")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count("folio").alias("folio_count"),
            F.count_distinct("ledger_ref").alias("reference_count"),
            total("cost").alias("cost"),
        )
    )


def frequent_unmatched_words(
    writeoffs: DataFrame,
    settings: ClaimSettings = ClaimSettings(),
    min_percent: float = 1,
    min_length: int = 4,
) -> DataFrame:
    """Return words that make up at least `min_percent` of those in unmatched claim destinations.

    Word counts use map-side aggregation, so exact counts cost no more than an approximate sketch.
    """
    destinations = classify_destinations(
        filter_claim_lines(writeoffs, settings), settings.carrier_rules
    )
    # A filter on the carrier would be pushed below the aggregation and run the rules on every line.
    unmatched_words = F.when(F.isnull("carrier"), words("destination", min_length))
    word_counts = materialize(
        destinations.select(F.explode(unmatched_words).alias("word"), "line_count")
        .groupBy("word")
        .agg(F.sum("line_count").alias("count_estimate"))
    )
    total_occurrences = word_counts.agg(F.sum("count_estimate")).scalar()
    return word_counts.filter(
        F.col("count_estimate") * 100 >= total_occurrences * min_percent
    )


def suggest_spellings(
    writeoffs: DataFrame,
    rules: Sequence[CarrierRule] = CARRIER_RULES,
    threshold: float = 0.6,
) -> DataFrame:
    """Suggest a similar known spelling and its carrier for each spelling that matches no rule.

    A spelling is a destination with all non-letter characters removed.
    """
    spellings = materialize(
        classify_destinations(writeoffs, rules)
        .groupBy(letters_only("destination").alias("spelling"))
        .agg(F.min("carrier").alias("carrier"))
    )
    unknown = spellings.filter(F.isnull("carrier")).select(
        F.col("spelling").alias("text")
    )
    known = spellings.filter(F.isnotnull("carrier")).withColumnRenamed(
        "spelling", "partner"
    )
    matches = find_similar_texts(unknown, known.select("partner"), threshold)
    return lookup(matches, known, ["partner"]).select(
        F.col("text").alias("spelling"),
        F.col("partner").alias("known_spelling"),
        "carrier",
        "similarity",
    )
