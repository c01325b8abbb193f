"""Unsupervised quality filtering: two fixed thresholds, then per-group outlier detection.

Documents are grouped by language and source. A robust centre and covariance are estimated from each
group's features, and a document is dropped if its Mahalanobis distance is improbably large.
Everything runs as Spark expressions and aggregations, and no text is shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    inline,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tastegrid.llm.expressions import let_bind
from tastegrid.llm.robust_scatter import RobustScatter, chi_square_quantile
from tastegrid.llm.tables import row_key, without
from tastegrid.storage.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
CAPITALS_PATTERN = r"\p{Lu}\p{Lu}+"
NON_LETTERS_PATTERN = r"[\x21-\x40\x5B-\x60\x7B-\x7E]+"

REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Feature expressions and their minimum standard deviations. The square root stabilizes the variance
# of a rate. The last four are 0 for most texts, so their minimum reflects a single occurrence.
FEATURE_MIN_SPREADS = {
    "ln((word_chars + 1) / (n_words + 1))": 0.005,
    "sqrt(n_non_letter_runs / (n_words + 1))": 0.005,
    "sqrt(n_symbols / (n_words + 1))": 0.03,
    "sqrt(n_capital_runs / (n_words + 1))": 0.03,
    "sqrt(n_dup_lines / (n_words + 1))": 0.03,
    f"sqrt(n_repeat_words / {REPEAT_WINDOW} / (n_words + 1))": 0.03,
}
SCATTER_ESTIMATOR = RobustScatter(tuple(FEATURE_MIN_SPREADS.values()))
# Prior standard deviation of every feature, used when the corpus is too small to estimate it.
VAGUE_SPREAD = 0.1
# Below this word count, feature variance grows, so the distance threshold is scaled up to match.
TYPICAL_WORDS = 400
# Rejection rate under a normal distribution. Real features have heavier tails.
TAIL_PROBABILITY = 1e-9
GLOBAL_GROUP_ID = 0


def compute_text_counts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, lang, source`` and counts over the full ``text``, all 0 if null or empty.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` the words covered by any 5-gram that occurs
    more than once. The 5-grams are compared by 64-bit hash.
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_counts_struct(words: Column) -> Column:
        count_exprs = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let_bind(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_capital_runs": regexp_count(text, lit(CAPITALS_PATTERN)),
            "n_non_letter_runs": regexp_count(text, lit(NON_LETTERS_PATTERN)),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in count_exprs.items())
        )

    counts_struct = let_bind(
        regexp_extract_all(text, lit(WORD_PATTERN), 0), build_counts_struct
    )
    return docs.select("doc_id", "lang", "source", inline(array(counts_struct)))


def evaluate_quality(
    docs: DataFrame,
    tail_probability: float = TAIL_PROBABILITY,
    estimator: RobustScatter = SCATTER_ESTIMATOR,
) -> DataFrame:
    """Return ``compute_text_counts`` plus ``base_failed``, ``kept`` and the squared ``distance``.

    A text fails the base rules if it has fewer than 10 words or more than 20% repeated words. The
    estimator is fitted on the rest, with feature vectors deduplicated so that copies cannot
    dominate a group. A null ``lang`` or ``source`` is treated as a regular grouping value. Smaller
    groups are shrunk more strongly towards the corpus-wide estimate. Very long texts and duplicate
    rows get no special handling, no other columns are read, and empty input returns no rows.
    """
    fails_base_rules = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    counts = materialize(compute_text_counts(docs), "counts").withColumn(
        "base_failed", expr(fails_base_rules)
    )
    features = {
        f"x{i}": expr(feature_sql) for i, feature_sql in enumerate(FEATURE_MIN_SPREADS)
    }
    group_key = xxhash64(isnull("lang"), "lang", isnull("source"), "source")
    points = counts.withColumns({"peers": group_key, **features})

    training_points = materialize(
        points.filter("NOT base_failed").select("peers", *features).distinct(), "fit"
    )
    groups = explode(array("peers", lit(GLOBAL_GROUP_ID))).alias("group")
    estimates = estimator.fit(training_points.select(groups, *features))
    estimates = estimator.shrunk(estimates, GLOBAL_GROUP_ID, VAGUE_SPREAD)

    fitted_groups = estimates.select(col("group").alias("peers"), "group")
    points = points.join(fitted_groups, "peers", "left").fillna(
        {"group": GLOBAL_GROUP_ID}
    )
    threshold = chi_square_quantile(1 - tail_probability, estimator.dimensions)
    is_kept = expr(
        f"NOT base_failed AND distance * least(1, n_words / {TYPICAL_WORDS}) <= {threshold}"
    )
    scored = estimator.with_distances(points, estimates)
    return scored.select(*counts.columns, is_kept.alias("kept"), "distance")


def drop_low_quality(
    docs: DataFrame, tail_probability: float = TAIL_PROBABILITY
) -> DataFrame:
    """Return rows that pass ``evaluate_quality``, decided per row even for null or duplicate ids."""
    columns = ("text", "lang", "source")
    key = row_key(*columns)
    evaluated = evaluate_quality(
        docs.select(key.alias("doc_id"), *columns), tail_probability
    )
    return without(docs, key, evaluated.filter("NOT kept").select("doc_id"))


def _count_repeated_words(words: Column) -> Column:
    def count_from_hashes(hashes: Column) -> Column:
        indexed = transform(hashes, lambda h, i: struct(h.alias("hash"), i.alias("at")))
        starts = let_bind(sort_array(indexed), _repeated_window_starts)
        has_repeats = size(array_distinct(hashes)) < size(hashes)
        return when(has_repeats, let_bind(starts, _count_covered_words)).otherwise(0)

    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    windows = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    return when(
        size(words) > REPEAT_WINDOW, let_bind(windows, count_from_hashes)
    ).otherwise(0)


def _repeated_window_starts(windows: Column) -> Column:
    """Return the ascending start positions of duplicate ``windows``, given sorted by hash."""

    def is_duplicate(window: Column, index: Column) -> Column:
        prev_hash, next_hash = (
            get(windows, index + offset)["hash"] for offset in (-1, 1)
        )
        return (window["hash"] == prev_hash) | (window["hash"] == next_hash)

    return sort_array(F.filter(windows, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts,
        lambda start, index: least(start - get(starts, index - 1), lit(REPEAT_WINDOW)),
    )
    return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)
