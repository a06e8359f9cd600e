"""Join data with skewed keys to a lookup table that has one row per key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from flatdock import settings
from flatdock.functions.sql import Sql, identifier
from flatdock.operators.columns import with_columns
from flatdock.sizes import fits_one_task
from flatdock.storage import checkpoint

FILE_KEYS = ("file_id",)

# Maximum number of salt buckets per join key.
_SALT_BUCKETS = 1 << 16
# Per-value overhead in a Spark row, excluding the value's text.
_BYTES_PER_VALUE = 8


class LookupTable:
    """A checkpointed table with one row per key that chooses a join strategy based on its size.

    Lookup tables such as per-file metadata grow with the input. Up to the broadcast threshold,
    the table is broadcast to avoid shuffling the other side. Above it, the join keys are salted
    and each lookup row is replicated only to the salt buckets that occur for its key.
    """

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str] = FILE_KEYS):
        self.keys = list(keys)
        self.facts = checkpoint(lookup_df)

    @cached_property
    def is_small(self) -> bool:
        """Whether the table's estimated size is within the broadcast threshold."""
        string_exprs = [f"string({identifier(name)})" for name in self.facts.columns]
        text_bytes = f"octet_length(concat_ws('', {', '.join(string_exprs)}))"
        size_expr = (
            f"coalesce(sum({text_bytes} + {_BYTES_PER_VALUE * len(string_exprs)}), 0)"
        )
        (size_bytes,) = self.facts.selectExpr(size_expr).first()
        return size_bytes <= settings.BROADCAST_BYTES.get(self.facts.sparkSession)

    def join(
        self, df: DataFrame, how: str = "left", spread: Sql | None = None
    ) -> DataFrame:
        """Join ``df`` to the lookup table; ``how`` is inner, left, left_semi or left_anti.

        ``spread`` is a deterministic salt expression that varies across the rows of a skewed key.
        It defaults to the block number of ``line_pos``, which keeps a small file in one bucket.
        """
        if self.is_small:
            return df.join(broadcast(self.facts), self.keys, how)
        spread = (
            spread
            or f"shiftright(line_pos, {settings.BLOCK_BITS.get(df.sparkSession)})"
        )
        return salted_join(df, self.facts, self.keys, how, spread)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    how: str = "left",
    *,
    keys: Sequence[str] = FILE_KEYS,
    spread: Sql | None = None,
) -> DataFrame:
    """Run a one-off :class:`LookupTable` join, skipping the checkpoint if ``df`` fits one task."""
    if fits_one_task(df):
        return df.join(lookup_df, list(keys), how)
    return LookupTable(lookup_df, keys).join(df, how, spread)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, spread: Sql
) -> DataFrame:
    """Join tables of any size, salting by ``spread`` to distribute skewed keys across tasks."""
    salted_df = with_columns(df, _shard=f"pmod(xxhash64({spread}), {_SALT_BUCKETS})")
    salted_keys = [*keys, "_shard"]
    replicated_lookup = (
        salted_df.select(salted_keys).distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_lookup, salted_keys, how).drop("_shard")
