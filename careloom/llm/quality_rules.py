"""Threshold-based quality rules on simple text metrics, compiled into one Spark expression.

The metrics follow Rae et al., "Scaling language models" (2021), appendix A. Evaluation requires no
shuffle, and no Python runs on the executors.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from careloom.llm.frames import WORD_PATTERN, let, text_or_empty, with_struct_fields

SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦▪]\s"
ELLIPSIS_LINE_PATTERN = r"(?s)^(?>.*\S)(?<=\.\.\.|…)"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it for with was as be have
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine
    de la le et les un une du en est que qui dans pour pas au sur
    el y los del se las por con no una su para es al lo
    """.split())


@dataclass(frozen=True)
class Rule:
    """A document passes if the metric named by `measure` is within the inclusive bounds."""

    measure: str
    least: float | None = None
    most: float | None = None

    def is_broken(self, value: Column) -> Column:
        return coalesce((value < self.least) | (value > self.most), lit(False))


# Very short or highly repetitive texts are unusable regardless of language or genre.
BASE_RULES = (Rule("n_words", least=50), Rule("repeat_word_ratio", most=0.5))

RULES = (
    *BASE_RULES,
    Rule("mean_word_length", least=3, most=12),
    Rule("symbol_ratio", most=0.1),
    Rule("stop_word_ratio", least=0.02),
    Rule("letter_word_ratio", least=0.7),
    Rule("dup_line_char_ratio", most=0.3),
    Rule("bullet_line_ratio", most=0.9),
    Rule("unfinished_line_ratio", most=0.3),
)

# Each ratio's numerator and denominator. A rule may reference a ratio or any of the counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "letter_word_ratio": ("n_letter_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "dup_line_char_ratio": ("dup_line_chars", "line_chars"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "unfinished_line_ratio": ("n_unfinished_lines", "n_lines"),
}


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the counts used by `RATIOS`, the metric names of the `failed_rules`, and a `kept` flag.

    Words are split on ASCII whitespace. Lines are split on \\n, and lines without words are ignored.
    `n_dup_lines` counts lines that duplicate an earlier line of the same text. `n_repeat_words`
    counts words covered by a repeated trigram, including its first occurrence. Ratios with a zero
    denominator are 0, so a null or empty text has all-zero metrics and fails the default rules.
    """
    counts = let(text_or_empty(), lambda text: _compute_text_stats(text, stop_words))
    results = let(counts, lambda stats: _evaluate_rules(stats, rules))
    return with_struct_fields(docs, results)


def _evaluate_rules(counts: Column, rules: Sequence[Rule]) -> Column:
    def get_metric(name: str) -> Column:
        if name not in RATIOS:
            return counts[name]
        numerator, denominator = RATIOS[name]
        return counts[numerator] / greatest(counts[denominator], lit(1))

    violations = [
        when(rule.is_broken(get_metric(rule.measure)), rule.measure) for rule in rules
    ]
    failed_rules = array_compact(array(*violations).cast("array<string>"))
    return counts.withField("failed_rules", failed_rules).withField(
        "kept", size(failed_rules) == 0
    )


def _compute_text_stats(text: Column, stop_words: Sequence[str]) -> Column:
    def compute_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        distinct_lines = array_distinct(lines)
        counts = {
            "n_words": size(words),
            "word_chars": _count_characters(words),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(*stop_word_variants))
            ),
            "n_letter_words": size(F.filter(words, _has_letter)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "line_chars": _count_characters(lines),
            "n_dup_lines": size(lines) - size(distinct_lines),
            "dup_line_chars": _count_characters(lines)
            - _count_characters(distinct_lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_unfinished_lines": size(
                F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN))
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    stop_word_variants = [
        variant for word in stop_words for variant in (word, word.capitalize())
    ]
    tokenized = struct(
        array_remove(split(regexp_replace(text, r"[\t-\r]", " "), " "), "").alias(
            "words"
        ),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    return let(tokenized, compute_counts)


def _has_letter(word: Column) -> Column:
    # Fast path: most words start with a lowercase letter, and a range check is cheaper than a regex.
    return word.between("a", "z") | word.rlike(r"\p{L}")


def _count_characters(strings: Column) -> Column:
    return length(concat_ws("", strings))


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by a repeated trigram, using a sort to take O(n log n) rather than O(n^2).

    Trigrams are first sorted as longs, with the hash in the high bits and the start index in the
    low bits. Only those with a duplicate hash, which are rare in prose, are compared as strings.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(3)]

    def pack_trigram(start: Column) -> Column:
        return shiftleft(F.hash(*get_trigram(start)).cast("long"), 32) + start

    def unpack_trigram(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1)
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("run"), start.alias("start")
        )

    keys = transform(sequence(lit(0), size(words) - 3), pack_trigram)
    candidates = transform(
        _filter_duplicates_by_key(keys, lambda key: shiftright(key, 32)), unpack_trigram
    )
    starts = _filter_duplicates_by_key(candidates, lambda item: item["run"])["start"]
    covered = array_distinct(
        flatten(transform(starts, lambda start: sequence(start, start + 2)))
    )
    return when(size(words) > 3, size(covered)).otherwise(0)


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose `key` is not unique. Sorting the items must also order them by `key`."""

    def select_duplicates(sorted_items: Column) -> Column:
        def has_duplicate(item: Column, index: Column) -> Column:
            return key(item).isin(
                *(key(get(sorted_items, index + offset)) for offset in (-1, 1))
            )

        return F.filter(sorted_items, has_duplicate)

    return let(sort_array(items), select_duplicates)
