"""Filter documents with interpretable quality rules, using native Spark expressions and no shuffle.

Two base rules reject texts that are too short or too repetitive. Additional rules are learned from
labelled documents, and each rejected document is annotated with the rule that rejected it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.corpus import WHITESPACE_CHARS, with_struct_fields, words
from tillworks.llm.decision_lists import Rule, first_matching_rule, learn_rules

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_EXAMPLES = 10_000

# Ratio features available to rules, as (numerator, denominator) column names.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
}

_POSITION_MASK = (1 << 30) - 1


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add count features computed over the full `text`, the `RATIOS` and `base_failed`.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts
    words covered by a trigram that occurs more than once. Null text is treated as empty, and a ratio
    with a zero denominator is 0. Existing columns with the same names are overwritten.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    special_chars = F.regexp_extract_all(text, F.lit(f"[^a-z{WHITESPACE_CHARS}]+"), 0)
    parts = F.struct(
        words(text).alias("words"),
        lines.alias("lines"),
        F.concat_ws("", special_chars).alias("marks"),
    )
    with_counts = with_struct_fields(docs, _bind_once(parts, _counts))

    ratios = {
        name: F.zeroifnull(F.try_divide(*operands)) for name, operands in RATIOS.items()
    }
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return with_counts.withColumns(
        ratios | {"base_failed": (F.col("n_words") < MIN_WORDS) | is_repetitive}
    )


def learn(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Rule]:
    """Learn rules that reject documents with `quality` 0 that pass the base rules.

    At most `max_examples` labelled documents are sampled by a hash of `doc_id`, which bounds the
    data broadcast and collected. Null labels are ignored, and conflicting labels resolve to the
    highest. Returns no rules unless both classes are present.
    """
    hash_order = [F.xxhash64("doc_id"), F.col("doc_id")]
    sampled_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg((F.max("quality") == 0).alias("poor"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(*hash_order)
        .limit(max_examples)
    )
    feature_names = ["n_words", *RATIOS]
    rows = (
        with_statistics(
            docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
        )
        .filter(~F.col("base_failed"))
        .select("doc_id", "poor", *feature_names)
        .orderBy(*hash_order, *feature_names)
        .take(max_examples)
    )
    features = {
        name: np.array([row[name] for row in rows], float) for name in feature_names
    }
    return learn_rules(features, np.array([row["poor"] for row in rows], bool))


def apply_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the statistics, `rejected_by` (null if the text passes) and `kept` to every row."""
    with_stats = with_statistics(docs)
    reason = (
        F.when(F.col("n_words") < MIN_WORDS, f"n_words < {MIN_WORDS}")
        .when(
            F.col("base_failed"), f"repeated_word_share > {MAX_REPEATED_PERCENT / 100}"
        )
        .otherwise(first_matching_rule(rules, with_stats))
    )
    return with_stats.withColumns({"rejected_by": reason, "kept": reason.isNull()})


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, avoiding re-evaluation per array element."""
    return F.transform(F.array(value), func)[0]


def _counts(parts: Column) -> Column:
    def count_matches(pattern: str) -> Column:
        return F.regexp_count(parts["marks"], F.lit(pattern))

    counts = {
        "n_words": F.size(parts["words"]),
        "word_chars": F.length(F.concat_ws("", parts["words"])),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": F.size(parts["lines"])
        - F.size(F.array_distinct(parts["lines"])),
        "n_repeat_words": _count_repeated_words(parts["words"]),
        "n_lines": F.size(parts["lines"]),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_digits": count_matches(r"\p{Nd}"),
        "n_stops": count_matches("[.!?]"),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to avoid pairwise comparison.

    Integers sort much faster than strings, so trigrams are first sorted by a hash with the position
    packed into its low bits. Only trigrams with matching hashes are then compared as strings.
    """

    def get_trigram(position: Column) -> list[Column]:
        return [all_words[position], all_words[position + 1], all_words[position + 2]]

    def encode_key(position: Column) -> Column:
        return (
            F.xxhash64(*get_trigram(position))
            .bitwiseAND(~_POSITION_MASK)
            .bitwiseOR(position)
        )

    def decode_key(key: Column) -> Column:
        position = key.bitwiseAND(_POSITION_MASK).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(position)).alias("words"),
            position.alias("place"),
        )

    def count_covered_words(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda position, i: F.least(position - F.get(positions, i - 1), F.lit(3)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    keys = F.transform(F.sequence(F.lit(0), F.size(all_words) - 3), encode_key)
    candidates = _filter_duplicates_by_key(
        keys, lambda key: key.bitwiseAND(~_POSITION_MASK)
    )
    duplicates = _filter_duplicates_by_key(
        F.transform(candidates, decode_key), lambda trigram: trigram["words"]
    )
    count = _bind_once(F.sort_array(duplicates["place"]), count_covered_words)
    return F.when(F.size(all_words) > 3, count).otherwise(0)


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Keep items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                key(F.get(sorted_items, i - 1)), key(F.get(sorted_items, i + 1))
            ),
        )

    return _bind_once(F.sort_array(items), keep_adjacent_duplicates)
