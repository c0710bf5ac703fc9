"""Rule-based quality filtering using only built-in Spark functions.

A table of thresholds is compiled into one projection over each document's metrics. The metrics are
computed per row, so the job runs as a single stage with no shuffle and no Python UDFs.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ditchbook.functions.evaluation import bind, evaluate_once
from ditchbook.llm.columns import unique_column_name, with_struct_fields
from ditchbook.llm.stop_words import STOP_WORDS


class Rule(NamedTuple):
    """Inclusive bounds on the metric ``count``, optionally divided by the metric ``per``."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


BASE_RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", at_least=2, at_most=12),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("words_without_letters", "n_letterless_words", per="n_words", at_most=0.3),
    Rule("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)

_SPACE = r"[\x20\x09-\x0D]"
_NOT_SPACE = r"[^\x20\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"
_BULLET = rf"\A{_SPACE}*+[-*•‣◦▪]{_SPACE}"
_ELLIPSIS = rf"(?:\.\.\.|…){_SPACE}*+\z"
_PHRASE_WORDS = 3


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``compute_text_metrics`` columns, the ``failed_rules`` names and a ``kept`` flag.

    ``kept`` is true if no rule failed. Bounds are inclusive and ratios with a zero denominator
    pass, so null and blank texts fail only on length. All rows are preserved, including duplicates.
    Existing columns with the same names are overwritten.
    """
    failures = [F.when(_violates_rule(rule), rule.name) for rule in rules]
    failed_rules = F.array_compact(F.array(*failures)).cast("ARRAY<STRING>")
    result_columns = {"failed_rules": failed_rules, "kept": F.size(failed_rules) == 0}
    return compute_text_metrics(docs, stop_words).withColumns(result_columns)


def drop_failing(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule, with their original columns unchanged."""
    wrapped = docs.select(F.struct("*").alias("row"), "text")
    return apply_rules(wrapped, rules, stop_words).filter("kept").select("row.*")


def compute_text_metrics(
    docs: DataFrame, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Add the metrics that rules can reference, computed over the full ``text``.

    Words are split on ASCII whitespace, and blank lines are ignored. Null text yields all zeros.

    - ``n_words``, ``word_chars``: word count and total code points in those words.
    - ``n_symbols``: characters in the set ``#*$%&|<>``.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once.
    - ``n_stop_words``, ``n_letterless_words``: stop words (any case); words with no letters.
    - ``n_lines``, ``n_dup_lines``: all lines; lines that duplicate an earlier line.
    - ``n_bullet_lines``, ``n_ellipsis_lines``: lines with a leading bullet; a trailing ellipsis.
    """
    text = F.coalesce("text", F.lit(""))
    words, lines, phrases = (
        unique_column_name(docs, base_name)
        for base_name in ("words", "lines", "phrases")
    )
    tokenized = (
        docs.withColumn(words, evaluate_once(F.array_remove(F.split(text, _SPACE), "")))
        .withColumn(
            lines,
            evaluate_once(
                F.filter(F.split(text, "\n"), lambda line: line.rlike(_NOT_SPACE))
            ),
        )
        .withColumn(phrases, evaluate_once(_sorted_phrases(F.col(words))))
    )
    stop_list = sorted(stop_words)
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_repeat_words": _count_repeated_words(F.col(phrases)),
        "n_stop_words": F.size(
            F.filter(words, lambda word: F.lower(word).isin(stop_list))
        ),
        "n_letterless_words": F.size(
            F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
        ),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(F.filter(lines, lambda line: line.rlike(_BULLET))),
        "n_ellipsis_lines": F.size(F.filter(lines, lambda line: line.rlike(_ELLIPSIS))),
    }
    fields = F.struct(
        *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )
    return with_struct_fields(tokenized, fields).drop(words, lines, phrases)


def _violates_rule(rule: Rule) -> Column:
    value = F.try_divide(rule.count, rule.per) if rule.per else F.col(rule.count)
    return (value < F.lit(rule.at_least)) | (value > F.lit(rule.at_most))


def _sorted_phrases(words: Column) -> Column:
    """Return all word trigrams with their start positions, sorted so duplicates are adjacent."""
    num_phrases = F.greatest(F.size(words) - (_PHRASE_WORDS - 1), F.lit(0))
    shifted = [
        F.slice(words, i + 1, num_phrases).alias(f"word{i}")
        for i in range(_PHRASE_WORDS)
    ]
    starts = F.slice(F.sequence(F.lit(0), num_phrases), 1, num_phrases).alias("start")
    return F.sort_array(F.arrays_zip(*shifted, starts))


def _count_repeated_words(phrases: Column) -> Column:
    def matches_at(phrase: Column, index: Column) -> Column:
        other = F.get(phrases, index)
        first, second, third = (
            phrase[f"word{i}"] == other[f"word{i}"] for i in range(3)
        )
        return third & second & first

    def count_covered_words(starts: Column) -> Column:
        word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(_PHRASE_WORDS)
            ),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)

    repeated = F.filter(
        phrases, lambda phrase, i: matches_at(phrase, i - 1) | matches_at(phrase, i + 1)
    )
    return bind(F.sort_array(repeated["start"]), count_covered_words)
