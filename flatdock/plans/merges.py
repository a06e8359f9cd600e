"""Merge operations that update existing rows in a target table as well as inserting new ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from flatdock.functions.sql import identifier, identifiers
from flatdock.operators.columns import aggregate_by, with_columns
from flatdock.operators.conform import select_valid_records
from flatdock.operators.lookup import LookupTable, join_lookup
from flatdock.plans.layouts import MarkerLayout
from flatdock.operators.timelines import with_next_time
from flatdock.sinks.versioned import DATA_FILE, Batch, VersionedTable
from flatdock.sizes import input_file_count
from flatdock.storage import staged

# Arrival order is determined by file, then by position within the file.
ARRIVAL_ORDER = ("file_id", "line_pos")


def upsert(
    table: VersionedTable,
    updates: DataFrame,
    keys: Sequence[str],
    *,
    order: Sequence[str] = (),
    sums: Sequence[str] = (),
    derived: Mapping[str, str] | None = None,
    batch: Batch | None = None,
) -> None:
    """Upsert ``updates``, keeping one row per key regardless of arrival order.

    Null keys are treated as equal. The ``sums`` columns are summed per key, and the other columns
    come from the row with the highest ``order``. ``derived`` maps column names to SQL expressions
    evaluated on the result. The call is idempotent without ``sums``; with them, pass a ``batch``
    to make it idempotent.

    Changed rows are sorted by key, so nearby keys are clustered in the same file and later calls
    rewrite few files. If the incoming keys can be broadcast, the unchanged rows in those files
    are copied without a shuffle.
    """
    value_columns = [name for name in updates.columns if name not in (*keys, *sums)]
    aggregates = {name: f"sum({identifier(name)})" for name in sums}
    if value_columns:
        values = identifiers(value_columns)
        sort_key = identifiers(order)
        aggregates["_latest"] = f"max_by(struct({values}), struct({sort_key}))"
    columns = [
        ("_latest." if name in value_columns else "") + identifier(name)
        for name in updates.columns
    ]

    def merge(existing: DataFrame) -> DataFrame:
        matched, unmatched = _split_by_keys(existing, updates, keys)
        merged = aggregate_by(matched.union(updates), keys, **aggregates).selectExpr(
            *columns
        )
        return with_columns(merged.orderBy(*keys).union(unmatched), **(derived or {}))

    table.rewrite(updates.select(*keys), merge, updates.schema, batch)


def merge_history(
    table: VersionedTable,
    versions: DataFrame,
    keys: Sequence[str],
    valid_from_column: str,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> None:
    """Merge ``versions`` into an SCD Type 2 history table, regardless of arrival order.

    The integer ``valid_from_column`` is renamed to ``valid_from``; rows where it is null are
    skipped. The exclusive ``valid_to`` is the key's next ``valid_from``, or null, so a late-arriving
    version splits the interval it falls in. Versions with the same key and time are deduplicated
    by keeping the highest ``order``. Those columns are also stored, making the call idempotent.

    As in :func:`upsert`, only files that contain an incoming key are rewritten.
    """
    updates = versions.withColumnRenamed(valid_from_column, "valid_from").filter(
        "valid_from IS NOT NULL"
    )
    version_keys = [*keys, "valid_from"]
    latest_expr = (
        f"max_by(struct({identifiers(updates.columns)}), struct({identifiers(order)}))"
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return aggregate_by(df, version_keys, _winner=latest_expr).select("_winner.*")

    with staged(updates) as updates:

        def merge(existing: DataFrame) -> DataFrame:
            matched, unmatched = _split_by_keys(existing, updates, keys)
            deduplicated = deduplicate(matched.drop("valid_to").unionByName(updates))
            history = with_next_time(deduplicated, keys, "valid_from", "valid_to")
            return history.orderBy(*map(identifier, version_keys)).unionByName(
                unmatched
            )

        schema = with_columns(updates, valid_to="valid_from").schema
        table.rewrite(updates.select(*map(identifier, keys)), merge, schema)


def merge_corrections(
    table: VersionedTable,
    updates: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Upsert the latest correction for each key, replacing all existing rows with that key.

    The table may contain duplicate ``keys``, and null keys never match. The ``order`` columns
    are not stored. Returns the merged table with the ``outcome`` of this merge for each
    row: ``replaced``, ``inserted`` or ``kept``.
    """
    schema = updates.drop(*order).schema
    # Match existing keys in the deduplication shuffle; each task sends a key at most once.
    existing_keys = with_columns(
        table.read(schema).select(*keys).dropna(), _stored="true"
    )
    ranked_updates = with_columns(updates, _rank=f"struct({identifiers(order)})")
    aggregates = {
        name: f"max_by({identifier(name)}, _rank)"
        for name in schema.names
        if name not in keys
    }
    outcome = (
        "CASE WHEN count(_rank) > 0 THEN if(any(_stored), 'replaced', 'inserted') END"
    )
    candidates = ranked_updates.unionByName(existing_keys, allowMissingColumns=True)
    latest = aggregate_by(candidates, keys, **aggregates, outcome=outcome).filter(
        "outcome IS NOT NULL"
    )

    with staged(latest) as latest:
        replaced_keys = latest.filter("outcome = 'replaced'").select(*keys)

        def merge(existing: DataFrame) -> DataFrame:
            unmatched = join_lookup(
                existing, replaced_keys, "left_anti", keys=keys, spread=DATA_FILE
            )
            return unmatched.select(schema.names).unionByName(
                latest, allowMissingColumns=True
            )

        written_path = table.rewrite(replaced_keys, merge, schema)
    # Files that this merge did not write may contain stale outcomes from an earlier merge.
    is_current = (
        f"contains(_metadata.file_path, '{written_path}') AND outcome IS NOT NULL"
    )
    return with_columns(table.read(), outcome=f"if({is_current}, outcome, 'kept')")


def apply_deliveries(
    table: VersionedTable,
    superseded: VersionedTable,
    lines: DataFrame,
    deliveries: DataFrame,
    layout: MarkerLayout,
) -> None:
    """Load whole files into a table and delete rows from files superseded by any delivery.

    ``superseded`` tracks the replaced file IDs, since a replacement can arrive before the
    original. It is written first, so the next run recovers from a failure between the two writes.
    The call is idempotent.
    """
    replaced = deliveries.filter("replaces_file_id != file_id").selectExpr(
        "replaces_file_id AS file_id"
    )
    superseded.rewrite(
        replaced, lambda existing: existing.union(replaced).distinct(), replaced.schema
    )

    incoming = lines.selectExpr("file_id", "true AS is_current")
    file_statuses = incoming.union(superseded.read().selectExpr("file_id", "false"))
    affected = LookupTable(
        aggregate_by(file_statuses, ["file_id"], is_current="every(is_current)")
    )
    current_lines = (
        affected.join(lines, "inner").filter("is_current").select(lines.columns)
    )
    valid_records = select_valid_records(layout.parse(current_lines), *ARRIVAL_ORDER)
    table.rewrite(
        affected.facts.select("file_id"),
        lambda existing: valid_records.unionByName(
            affected.join(existing, "left_anti")
        ),
        valid_records.schema,
    )


def _split_by_keys(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``existing`` into rows that may match ``updates`` and rows that can skip the shuffle."""
    # Hashing makes the join null-safe. A collision only sends an extra row through the merge.
    key_hash = f"xxhash64({identifiers(keys)}) AS _key_hash"
    update_hashes = updates.selectExpr(key_hash).distinct()
    if (
        input_file_count(existing)
        and (lookup := LookupTable(update_hashes, ["_key_hash"])).is_small
    ):
        hashed = existing.selectExpr("*", key_hash)
        matched = lookup.join(hashed, "left_semi")
        unmatched = lookup.join(hashed, "left_anti")
        return matched.drop("_key_hash"), unmatched.drop("_key_hash")
    return existing, existing.limit(0)
