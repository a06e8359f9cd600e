"""Quality filtering based on per-document metrics and per-host boilerplate line detection.

Uses only built-in Spark functions. Lines are counted by hash, so the text is shuffled at most once
(to remove frequent lines), and not at all if the cleaned text is not selected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from flatdock.functions.sql import Sql, bind, identifier, literal
from flatdock.llm.documents import (
    DOC_KEY,
    has_word,
    join_as_struct,
    lines,
    normalise_whitespace,
    unused_column_name,
    remove_lines,
    words,
)
from flatdock.llm.workspace import workspace
from flatdock.operators.columns import aggregate_by, with_columns, with_pushdown_barrier

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOL_PATTERN = literal("[#*$%&|<>]")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`evaluate_quality`.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are in repeated trigrams.

    A line is frequent on a host if it appears in more than ``max_line_documents`` of the host's
    documents and in more than ``max_line_percent`` of them. The count threshold limits false
    positives on small hosts, and the percentage does so on large ones. A document is also rejected
    if less than ``min_kept_percent`` of its words remain after removing frequent lines.
    """

    host_column: str = "source"
    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 4
    max_line_percent: float = 0.5
    min_kept_percent: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, frequent line details and pass/fail flags to ``docs``.

    ============================  ===============================================================
    ``n_words``, ``word_chars``   number of words, and total code points in those words
    ``n_symbols``                 number of characters from the set ``#*$%&|<>``
    ``n_dup_lines``               number of non-blank lines duplicating an earlier line of the text
    ``n_repeat_words``            number of words in trigrams that occur more than once in the text
    ``base_failed``               whether the document fails the word count or repetition check
    ``removed_lines``             zero-based line numbers of the frequent lines
    ``n_removed_words``           number of words in the frequent lines
    ``cleaned_text``              text with the frequent lines removed
    ``kept``                      whether it passes the base checks and retains enough words
    ============================  ===============================================================

    Lines are compared after lowercasing, collapsing whitespace and replacing each number with 0.
    Blank lines are never removed. Documents with identical text count once, so copies of an article
    are not mistaken for boilerplate, and duplicate rows get identical results. Rows with a null
    host are grouped as one host. Null or empty text has no words and fails; long text is never
    truncated. Ids are ignored and may be null. Empty input produces an empty result.
    """
    evaluated_df, output_exprs, temp_cols = _apply_quality_rules(docs, rules)
    return with_columns(evaluated_df, **output_exprs).drop(*temp_cols)


def filter_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return rows that pass :func:`evaluate_quality`, with the input columns and cleaned text."""
    evaluated_df, output_exprs, temp_cols = _apply_quality_rules(docs, rules)
    return with_columns(
        evaluated_df.filter(output_exprs["kept"]), text=output_exprs["cleaned_text"]
    ).drop(*temp_cols)


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules
) -> tuple[DataFrame, dict[str, Sql], list[str]]:
    """Return ``docs`` with temporary columns, the output expressions, and the columns to drop."""
    join_keys = {"host": f"xxhash64({identifier(rules.host_column)})", **DOC_KEY}
    metrics_col = unused_column_name(docs, "measures")
    metrics_df = with_pushdown_barrier(docs, metrics_col, _compute_metrics("text"))
    joined_df, boilerplate_col = join_as_struct(
        metrics_df, _find_frequent_lines(docs, join_keys, rules), join_keys
    )
    n_words = f"{metrics_col}.n_words"
    n_removed = f"coalesce({boilerplate_col}.n_words, 0)"
    too_repetitive = (
        f"100 * {metrics_col}.n_repeat_words > {rules.max_repeat_percent} * {n_words}"
    )
    base_failed = f"({n_words} < {rules.min_words} OR {too_repetitive})"
    too_much_boilerplate = (
        f"100 * ({n_words} - {n_removed}) < {rules.min_kept_percent} * {n_words}"
    )
    output_exprs = {name: f"{metrics_col}.{name}" for name in QUALITY_METRICS} | {
        "base_failed": base_failed,
        "removed_lines": f"coalesce({boilerplate_col}.line_numbers, array())",
        "n_removed_words": n_removed,
        "cleaned_text": remove_lines("text", f"{boilerplate_col}.line_numbers"),
        "kept": f"NOT ({base_failed} OR {too_much_boilerplate})",
    }
    return joined_df, output_exprs, [metrics_col, boilerplate_col]


def _find_frequent_lines(
    docs: DataFrame, join_keys: dict[str, Sql], rules: QualityRules
) -> DataFrame:
    """Return the line numbers and total word count of frequent lines, per affected document."""
    keyed_df = docs.selectExpr(
        *(f"{sql} AS {name}" for name, sql in join_keys.items()), "text"
    )
    lines_df = keyed_df.selectExpr(
        *join_keys, f"posexplode({lines('text')}) AS (line_no, line)"
    )
    normalised_line = normalise_whitespace("regexp_replace(lower(line), '[0-9]+', '0')")
    hashed_df = with_columns(
        lines_df.filter(has_word("line")), line=normalised_line
    ).selectExpr(
        *join_keys,
        "line_no",
        "xxhash64(line) AS line_hash",
        "octet_length(line) - octet_length(replace(line, ' ', '')) + 1 AS n_words",
    )
    with workspace(docs.sparkSession, "quality") as work:
        staged_df = work.stage(hashed_df)
        host_counts_df = work.stage(
            aggregate_by(staged_df, ["host"], n_all="count(DISTINCT text_hash)")
        )
        line_counts_df = aggregate_by(
            staged_df, ["host", "line_hash"], n_with="count(DISTINCT text_hash)"
        )
        frequent_lines_df = work.stage(
            line_counts_df.filter(f"n_with > {rules.max_line_documents}")
            .join(host_counts_df, "host")
            .filter(f"100 * n_with > {rules.max_line_percent} * n_all")
            .select("host", "line_hash")
        )
        return work.publish(
            aggregate_by(
                staged_df.join(
                    frequent_lines_df, ["host", "line_hash"], "left_semi"
                ).distinct(),
                list(join_keys),
                line_numbers="sort_array(collect_list(line_no))",
                n_words="sum(n_words)",
            )
        )


def _compute_metrics(text: Sql) -> Sql:
    non_blank_lines = f"filter({lines(text)}, line -> {has_word('line')})"
    metric_exprs = (
        "size(words)",
        "length(concat_ws('', words))",
        f"coalesce(regexp_count({text}, {_SYMBOL_PATTERN}), 0)",
        bind("worded", non_blank_lines, "size(worded) - size(array_distinct(worded))"),
        f"if(size(words) < 4, 0, {_count_repeated_words('words')})",
    )
    fields = ", ".join(
        f"bigint({expr}) AS {name}" for name, expr in zip(QUALITY_METRICS, metric_exprs)
    )
    return bind("words", words(text), f"struct({fields})")


def _count_repeated_words(words: Sql) -> Sql:
    """Count the words covered by repeated trigrams. Sorting finds duplicates in O(n log n)."""
    trigram = f"concat_ws(' ', {words}[i], {words}[i + 1], {words}[i + 2])"
    trigrams = f"transform(sequence(0, size({words}) - 3), i -> struct({trigram} AS phrase, i AS at))"
    is_duplicate = (
        "p['phrase'] IN (get(ranked, i - 1)['phrase'], get(ranked, i + 1)['phrase'])"
    )
    starts = (
        f"sort_array(transform(filter(ranked, (p, i) -> {is_duplicate}), p -> p['at']))"
    )
    # Each trigram contributes three words, minus any overlap with the previous one.
    increments = "transform(starts, (start, i) -> least(start - get(starts, i - 1), 3))"
    n_covered = bind(
        "starts", starts, f"aggregate({increments}, 0, (total, gain) -> total + gain)"
    )
    return bind("ranked", f"sort_array({trigrams})", n_covered)
