"""Quality rules with cutoffs calibrated to guarantee a bound on the false rejection rate.

Implements "Learn then Test" (Angelopoulos et al., 2021). Each cutoff on a fixed grid has the null
hypothesis "it rejects too many good documents", which is checked with an exact binomial test on
labelled documents. Uses only built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm.columns import (
    has_words,
    get_valid_labels,
    let,
    settle,
    sanitized_text,
    with_struct_fields,
    with_lookup,
    split_words,
)

# Each rule caps the ratio of two metric columns, given as (numerator, denominator).
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
GRID_STEPS = 200


def add_text_metrics(
    documents: DataFrame, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Add the metric columns used by the rules, and the `base_failed` flag.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` the
    characters in `#*$%&|<>`, `n_capitals` uppercase letters, `n_lines` non-blank lines,
    `n_dup_lines` non-blank lines that duplicate an earlier one, and `n_repeat_words` the words in
    any repeated trigram. `base_failed` flags documents with too few or too many repeated words:
    fewer than `min_words` in total, or more than `max_repeat_percent` percent repeated.

    Each row is processed independently and in full, regardless of its id. A null or empty text has
    0 for every metric and therefore fails.
    """

    def build_metrics_struct(text: Column, words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in metrics.items()]
        )

    def compute_metrics(text: Column) -> Column:
        non_blank_lines = F.filter(F.split(text, "\n"), has_words)
        return let(
            split_words(text),
            lambda words: let(
                non_blank_lines, lambda lines: build_metrics_struct(text, words, lines)
            ),
        )

    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return with_struct_fields(
        documents, let(sanitized_text(), compute_metrics)
    ).withColumn("base_failed", base_failed)


def calibrate_cutoffs(
    metrics_df: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Select a `cutoff` for each `stratum` and `rule` using documents with a `quality` label.

    With probability `confidence`, simultaneously across all strata, the selected rules together
    reject at most `max_false_rejection` of the good documents that passed the base checks. That
    rate is split equally between rules. The significance level is Bonferroni-corrected across rules
    and strata. Within a rule, cutoffs are tested from most to least lenient (fixed-sequence
    testing), which needs no further correction.

    The certified cutoff with the highest accuracy is selected, with ties going to the most lenient.
    A rule has no row if there are too few labels to certify it or if it does not improve accuracy.
    Null is a separate stratum. Null and conflicting labels are ignored; duplicate rows count once.
    """
    steps_by_rule = F.create_map(
        *[expr for rule in RULES for expr in (F.lit(rule), _compute_grid_step(rule))]
    )
    holdout = (
        metrics_df.filter(~F.col("base_failed"))
        .select(
            "doc_id",
            F.col(stratum).alias("stratum"),
            F.map_entries(steps_by_rule).alias("steps"),
        )
        .join(get_valid_labels(labels, "quality"), "doc_id")
        .distinct()
        .select("stratum", "label", F.inline("steps").alias("rule", "step"))
    )
    histogram = settle(
        holdout.groupBy("stratum", "rule", "step").agg(
            F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad")
        ),
        "rule-histogram",
    )
    n_families = max(1, histogram.select("stratum", "rule").distinct().count())

    family_window = Window.partitionBy("stratum", "rule")
    cumulative_window = family_window.orderBy(F.desc("step"))
    candidates = histogram.select(
        "stratum",
        "rule",
        (F.col("step") / GRID_STEPS).alias("cutoff"),
        F.sum("good").over(family_window).alias("n_good"),
        F.sum("good").over(cumulative_window).alias("good_rejected"),
        F.sum("bad").over(cumulative_window).alias("bad_rejected"),
    )
    gain = F.col("bad_rejected") - F.col("good_rejected")
    max_rate_per_rule = max_false_rejection / len(RULES)
    certified = (
        candidates.filter(gain > 0)
        .withColumn(
            "p_value",
            binomial_cdf(F.col("good_rejected"), F.col("n_good"), max_rate_per_rule),
        )
        .filter(F.col("p_value") <= (1 - confidence) / n_families)
    )
    best = F.max_by(F.struct(*certified.columns), F.struct(gain, "cutoff"))
    return certified.groupBy("stratum", "rule").agg(best.alias("best")).select("best.*")


def apply_cutoffs(
    metrics_df: DataFrame, cutoffs: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Add `failed_rules` (rules whose ratio is at or above the cutoff) and the `kept` flag.

    In a stratum without cutoffs, `kept` depends only on `base_failed`.
    """
    cutoffs_by_rule = F.map_from_entries(F.collect_list(F.struct("rule", "cutoff")))
    stratum_cutoffs = settle(
        cutoffs.groupBy("stratum").agg(cutoffs_by_rule.alias("limits")), "cutoffs"
    )

    def evaluate_rules(match: Column) -> Column:
        violations = [
            F.when(_compute_grid_step(rule) / GRID_STEPS >= match["limits"][rule], rule)
            for rule in RULES
        ]
        failed_rules = F.array_compact(F.array(*violations))
        is_kept = ~F.col("base_failed") & (F.size(failed_rules) == 0)
        return F.struct(failed_rules.alias("failed_rules"), is_kept.alias("kept"))

    return with_lookup(
        metrics_df, {"stratum": F.col(stratum)}, stratum_cutoffs, evaluate_rules
    )


def binomial_cdf(successes: Column, trials: Column, rate: float) -> Column:
    """Return the binomial probability P(X <= `successes`) by direct summation.

    Terms are computed relative to the term at `successes`, moving outward in both directions until
    they are negligible in double precision. This avoids factorials and takes O(sqrt(trials)) steps.
    """
    odds = rate / (1 - rate)
    distances = F.sequence(F.lit(1), F.ceil(12 * F.sqrt(trials * rate) + 40))

    def sum_tail(term_ratio) -> Column:
        """Sum r(1) + r(1) r(2) + ... by Horner's method, capped to stay finite for the division."""
        return F.aggregate(
            F.reverse(distances),
            F.lit(0.0),
            lambda acc, d: F.least(
                F.greatest(term_ratio(d), F.lit(0.0)) * (1 + acc), F.lit(1e200)
            ),
        )

    lower_tail = 1 + sum_tail(
        lambda d: (successes - d + 1) / (trials - successes + d) / odds
    )
    upper_tail = sum_tail(
        lambda d: (trials - successes - d + 1) / (successes + d) * odds
    )
    return 1 / (1 + upper_tail / lower_tail)


def _compute_grid_step(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return F.floor(
        GRID_STEPS * F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting so that duplicates are adjacent."""
    n_words = F.size(words)
    trigrams = F.arrays_zip(
        words.alias("a"),
        F.slice(words, 2, n_words).alias("b"),
        F.slice(words, 3, n_words).alias("c"),
        F.sequence(F.lit(0), n_words).alias("at"),
    )

    def is_same_trigram(left: Column, right: Column) -> Column:
        return (
            (left["c"] == right["c"])
            & (left["b"] == right["b"])
            & (left["a"] == right["a"])
        )

    def find_duplicates(sorted_trigrams: Column) -> Column:
        return F.filter(
            sorted_trigrams,
            lambda trigram, i: is_same_trigram(trigram, F.get(sorted_trigrams, i - 1))
            | is_same_trigram(trigram, F.get(sorted_trigrams, i + 1)),
        )

    starts = let(F.sort_array(trigrams), find_duplicates)["at"]
    covered_positions = F.flatten(
        F.transform(starts, lambda start: F.sequence(start, start + 2))
    )
    return F.size(F.array_distinct(covered_positions))
