"""Mix sources to target weights using deterministic hash-based sampling.

Each source's target consists of a number of full passes plus a partial pass, which samples the
documents whose hash is below a threshold. The threshold is found from a histogram of word counts per
hash bucket, refining only the bucket that contains it. Documents are never sorted or grouped by
source, so skewed sources need no special handling. Uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flatdock.functions.sql import Sql
from flatdock.llm.documents import has_word, join_as_struct, unused_column_name, words
from flatdock.llm.workspace import Workspace, workspace
from flatdock.operators.columns import aggregate_by, with_columns

_HASH_BITS = 60
_BUCKET_BITS = 10
_WORD_COUNT_EXPR = f"bigint(size({words('text')}))"
# Non-null join key that preserves the sort order of sources, with nulls last.
_SOURCE_KEY = "coalesce(concat('+', source), '~')"
_CUTOFF_KEYS = ["source_key", "budget"]


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order, nulls last."""
    weight_index = (
        f"(row_number() OVER (ORDER BY source NULLS LAST) - 1) % {len(cycle)}"
    )
    return with_columns(
        docs.select("source").distinct(),
        weight=f"{_double_array_literal(cycle)}[{weight_index}]",
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    *,
    max_passes: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs`` once per budget, with its number of copies in that mix.

    A budget is the size of a mix as a multiple of the total word count of ``docs``. It is allocated
    by ``weights``, which has ``source`` and ``weight`` columns. Each target is capped at
    ``max_passes`` times the source size, and the excess is redistributed to other sources by weight.
    Mixes are nested: a larger mix includes every copy in a smaller one. Results are deterministic
    for the same rows and ``seed``.

    The added columns are ``budget``, the document's ``size`` in words, the ``source_size`` and
    ``target`` of its source, and ``copies``. A source deviates from its target by at most half of
    one document, whatever its length. Rows with the same id and text get the same number of copies,
    so they count as one document for this bound.

    Null is treated as a regular source, and ids may be null. Sources without a positive weight are
    not sampled, and duplicate weight entries are summed. A text that is null or has no words has
    size 0 and is never sampled. Empty input gives an empty result.
    """
    cutoffs = _compute_cutoffs(docs, weights, budgets, max_passes, seed)
    joined, cutoff_col = join_as_struct(
        with_columns(docs, size=_WORD_COUNT_EXPR), cutoffs, {"source_key": _SOURCE_KEY}
    )
    output_columns = {
        name: f"{cutoff_col}.{name}" for name in ("budget", "source_size", "target")
    }
    return with_columns(
        joined, **output_columns, copies=_copies(cutoff_col, seed)
    ).drop(cutoff_col)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    *,
    max_passes: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by :func:`plan_mix`, emitting each row unchanged once per copy."""
    cutoffs = _compute_cutoffs(docs, weights, [budget], max_passes, seed)
    joined, cutoff_col = join_as_struct(docs, cutoffs, {"source_key": _SOURCE_KEY})
    copy_col = unused_column_name(joined, "copy")
    explode_copies = expr(f"explode(array_repeat(0, {_copies(cutoff_col, seed)}))")
    return joined.withColumn(copy_col, explode_copies).drop(cutoff_col, copy_col)


def _sampling_hash(seed: int) -> Sql:
    return f"shiftrightunsigned(xxhash64({seed}L, doc_id, text), {64 - _HASH_BITS})"


def _copies(cutoff_col: str, seed: int) -> Sql:
    return f"if({has_word('text')}, {cutoff_col}.passes + if({_sampling_hash(seed)} < {cutoff_col}.threshold, 1, 0), 0)"


def _double_array_literal(values: Sequence[float]) -> Sql:
    return f"array({', '.join(f'{float(value)}D' for value in values)})"


def _compute_cutoffs(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_passes: int,
    seed: int,
) -> DataFrame:
    """Compute the target, full pass count and partial-pass threshold per source and budget."""
    if not budgets or min(budgets) < 0 or max_passes < 1:
        raise ValueError(
            "A mix needs budgets that are not negative, and at least one pass"
        )
    with workspace(docs.sparkSession, "mix") as work:
        sizes = work.stage(
            docs.selectExpr(
                f"{_SOURCE_KEY} source_key",
                f"{_sampling_hash(seed)} draw",
                f"{_WORD_COUNT_EXPR} size",
            )
        )
        targets = work.stage(_targets(sizes, weights, sorted(set(budgets)), max_passes))
        thresholds = _find_sampling_thresholds(
            work, sizes.filter("size > 0"), targets.select(*_CUTOFF_KEYS, "wanted")
        )
        return work.publish(
            targets.drop("wanted").join(thresholds, _CUTOFF_KEYS, "left")
        )


def _targets(
    sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_passes: int
) -> DataFrame:
    positive_weights = with_columns(
        weights.filter("weight > 0"), source_key=_SOURCE_KEY
    )
    sources = aggregate_by(sizes, ["source_key"], source_size="sum(size)").join(
        aggregate_by(positive_weights, ["source_key"], weight="double(sum(weight))"),
        "source_key",
        "left",
    )
    # Water-filling: sources reach their cap in order of size / weight. For each source, compute the
    # words per unit weight assuming only the preceding sources are capped. The maximum is the true rate.
    budget_window = "PARTITION BY budget"
    ascending_window = f"{budget_window} ORDER BY source_size / weight NULLS LAST, source_key ROWS BETWEEN"
    capped_size = f"sum(source_size) OVER ({ascending_window} UNBOUNDED PRECEDING AND CURRENT ROW) - source_size"
    descending_window = f"{budget_window} ORDER BY source_size / weight DESC NULLS FIRST, source_key DESC"
    remaining_budget = f"budget * sum(source_size) OVER ({budget_window}) - {max_passes} * ({capped_size})"
    rates = with_columns(
        with_columns(sources, budget=f"explode({_double_array_literal(budgets)})"),
        rate=f"({remaining_budget}) / sum(weight) OVER ({descending_window})",
    )
    allocation = f"coalesce(weight * max(rate) OVER ({budget_window}), 0)"
    targets = with_columns(
        rates, target=f"least({allocation}, {max_passes} * source_size)"
    )
    passes = "int(floor(target / greatest(source_size, 1)))"
    remainder = f"target - {passes} * source_size AS wanted"
    return targets.selectExpr(
        *_CUTOFF_KEYS, "source_size", "target", f"{passes} AS passes", remainder
    )


def _find_sampling_thresholds(
    work: Workspace, sizes: DataFrame, remainders: DataFrame
) -> DataFrame:
    """Find the hash threshold whose sampled word count is closest to ``wanted``, per source and budget."""
    boundary = with_columns(remainders, bucket="0L")
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        sizes = with_columns(sizes, bucket=f"shiftright(draw, {shift})")
        histogram = aggregate_by(
            sizes,
            ["source_key", "bucket"],
            size="sum(size)",
            low="min(draw)",
            high="max(draw)",
        )
        child_buckets = with_columns(
            histogram, parent=f"shiftright(bucket, {_BUCKET_BITS})"
        ).join(
            boundary.selectExpr(*_CUTOFF_KEYS, "wanted", "bucket AS parent"),
            ["source_key", "parent"],
        )
        cumulative_size = (
            f"sum(size) OVER (PARTITION BY {', '.join(_CUTOFF_KEYS)} ORDER BY bucket)"
        )
        remaining = with_columns(
            child_buckets, wanted=f"wanted - ({cumulative_size} - size)"
        )
        boundary = work.stage(remaining.filter("wanted >= 0 AND wanted < size"))
        if boundary.filter("low < high").isEmpty():
            break
        sizes = work.stage(sizes.join(boundary, ["source_key", "bucket"], "left_semi"))
    return boundary.selectExpr(
        *_CUTOFF_KEYS, "low + if(2 * wanted > size, 1, 0) AS threshold"
    )
