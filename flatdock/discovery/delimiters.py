"""Detect a file's delimiter from its contents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flatdock.functions.sql import Sql, bind, literal, literals
from flatdock.functions.tokens import count_tokens, split_lines
from flatdock.operators.columns import aggregate_by
from flatdock.operators.whole_files import distribute_records

CANDIDATE_DELIMITERS = ("|", ",", ";", "\t")


def detect_delimiters(
    files: DataFrame, candidates: Sequence[str] = CANDIDATE_DELIMITERS
) -> DataFrame:
    """Return the most frequent (``delim``, ``token_count``) pair across each file's lines.

    ``support`` is the number of matching lines. Ties are broken by higher token count, then by
    candidate order. A file in which no candidate splits any line gets nulls and a support of 0.
    """
    widths = ", ".join(
        _count_tokens_if_delimited("record_text", delim) for delim in candidates
    )
    # Append an empty line so every file stays in the output via its row for the first candidate.
    lines = f"array_append(coalesce({split_lines('file_text')}, array()), '')"
    votes = (
        distribute_records(files.select("file_id", "file_text"), lines)
        .selectExpr(
            "file_id", f"posexplode(array({widths})) AS (candidate, token_count)"
        )
        .filter("token_count > 1 OR candidate = 0")
    )
    vote_counts = aggregate_by(votes, votes.columns, support="count(*)")
    best_vote = "max(if(token_count > 1, struct(support, token_count, -candidate AS precedence), NULL))"
    return aggregate_by(vote_counts, ["file_id"], best=best_vote).selectExpr(
        "file_id",
        f"get(array({literals(candidates)}), -best.precedence) AS delim",
        "best.token_count",
        "coalesce(best.support, 0) AS support",
    )


def detect_delimiter_expr(
    text: Sql, candidates: Sequence[str] = CANDIDATE_DELIMITERS
) -> Sql:
    """Build a per-row equivalent of :func:`detect_delimiters`, for small files."""
    count = len(candidates)
    # Encode each vote as one integer that ranks by higher token count, then by candidate order.
    line_votes = (
        f"{_count_tokens_if_delimited('_line', delim)} * {count} - {i}"
        for i, delim in enumerate(candidates)
    )
    votes = f"flatten(transform({split_lines(text)}, _line -> array({', '.join(line_votes)})))"
    support_and_vote = (
        "array(array_size(_votes) - array_size(array_remove(_votes, _vote)), _vote)"
    )
    most_frequent = f"get(array_max(transform(array_distinct(_votes), _vote -> {support_and_vote})), 1)"
    best_vote = bind(
        "_votes", f"filter({votes}, _vote -> _vote > {count})", most_frequent
    )
    return f"get(array({literals(candidates)}), pmod(-{best_vote}, {count}))"


def _count_tokens_if_delimited(line: Sql, delimiter: str) -> Sql:
    return f"if(contains({line}, {literal(delimiter)}), {count_tokens(line, delimiter)}, NULL)"
