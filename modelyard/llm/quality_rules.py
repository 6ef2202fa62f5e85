"""Check documents against threshold-based quality rules, compiled into a single column expression without UDFs."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import let
from modelyard.llm.rows import WORD, text_or_empty, with_struct_fields, split_words
from modelyard.llm.stop_words import STOP_WORDS

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3
BULLET_LINE = r"^\s*[-*•‣◦]\s"
ELLIPSIS_ENDINGS = ("...", "…")

# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "capital_word_share": ("n_capital_words", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "dup_line_char_share": ("dup_line_chars", "line_chars"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}
COUNTS = tuple(
    dict.fromkeys(name for pair in RATIOS.values() for name in reversed(pair))
)


class QualityRule(NamedTuple):
    """Inclusive lower and upper bounds on a count or ratio."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


BASE_RULES = (
    QualityRule("too_short", "n_words", low=50),
    QualityRule("repeated_phrases", "repeat_word_share", high=0.5),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("odd_word_length", "mean_word_length", low=2.5, high=12),
    QualityRule("many_symbols", "symbols_per_word", high=0.25),
    QualityRule("few_stop_words", "stop_word_share", low=0.03),
    QualityRule("shouting", "capital_word_share", high=0.5),
    QualityRule("few_letters", "letterless_word_share", high=0.4),
    QualityRule("repeated_lines", "dup_line_share", high=0.6),
    QualityRule("long_repeated_lines", "dup_line_char_share", high=0.3),
    QualityRule("mostly_bullets", "bullet_line_share", high=0.9),
    QualityRule("many_ellipses", "ellipsis_line_share", high=0.5),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``text`` counts, the names of any ``failed_rules``, and a ``kept`` flag to each row of ``docs``.

    Rows are evaluated independently, so no shuffle is needed and duplicate rows get identical results. Null texts are
    treated as empty, and long texts are not truncated. A value equal to a threshold passes, as does a ratio with a zero
    denominator. Empty input produces no rows, and all other columns are passed through, including nulls.
    """
    unknown = {rule.measure for rule in rules} - {*COUNTS, *RATIOS}
    if unknown:
        raise ValueError(f"unknown measures: {sorted(unknown)}")

    def evaluate_rules(counts: Column) -> Column:
        names = F.array(
            *[F.when(_violates_rule(rule, counts), rule.name) for rule in rules]
        )
        failed = F.array_compact(names.cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", F.size(failed) == 0
        )

    return with_struct_fields(
        docs, let(text_counts(text_or_empty(), stop_words), evaluate_rules)
    )


def text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of :data:`COUNTS`. Words are split on ASCII whitespace, and blank lines are ignored."""

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        distinct_lines = F.array_distinct(lines)
        counts = {
            "n_words": F.size(words),
            "word_chars": _count_chars(words),
            "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: F.lower(word).isin(list(stop_words)))
            ),
            "n_capital_words": F.size(
                F.filter(words, lambda word: word.rlike(r"^\p{Lu}{2}\P{Ll}*$"))
            ),
            "n_letterless_words": F.size(
                F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(distinct_lines),
            "line_chars": _count_chars(lines),
            "dup_line_chars": _count_chars(lines) - _count_chars(distinct_lines),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
        }
        return F.struct(*[counts[name].cast("bigint").alias(name) for name in COUNTS])

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        F.struct(split_words(text).alias("words"), lines.alias("lines")), compute_counts
    )


def _violates_rule(rule: QualityRule, counts: Column) -> Column:
    if rule.measure in RATIOS:
        value = F.try_divide(*[counts[name] for name in RATIOS[rule.measure]])
    else:
        value = counts[rule.measure]
    return (value < F.lit(rule.low)) | (value > F.lit(rule.high))


def _count_chars(strings: Column) -> Column:
    return F.length(F.concat_ws("", strings))


def _ends_in_ellipsis(line: Column) -> Column:
    ends_with_dots, ends_with_char = (
        F.rtrim(line, F.lit(" \t\r")).endswith(ending) for ending in ELLIPSIS_ENDINGS
    )
    return ends_with_dots | ends_with_char


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once. Sorting makes duplicate n-grams adjacent."""

    def build_ngram(start: Column) -> Column:
        phrase = F.concat_ws(
            " ", *[words[start + offset] for offset in range(WINDOW_WORDS)]
        )
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["phrase"].isin(
                F.get(ngrams, index - 1)["phrase"], F.get(ngrams, index + 1)["phrase"]
            )

        starts = F.filter(ngrams, is_duplicate)["start"]
        positions = F.transform(
            starts,
            lambda start: F.array(*[start + offset for offset in range(WINDOW_WORDS)]),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), build_ngram
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, let(F.sort_array(ngrams), count_covered_words)
    ).otherwise(0)
