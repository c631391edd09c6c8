"""Repair rules that fix common omissions in manually created workbooks before validation.

The values DataFrame is materialized once and then only projected and filtered. Joins are limited to keys and
lookups. When later rules read a rule's additions, only those are materialized, which keeps the query plan shallow.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from fnmatch import fnmatchcase
from typing import ClassVar

from pyspark.sql import DataFrame

from tablegate.bundle import ROW_KEY, SYSTEM_ID, TABLE_KEY, VALUE_KEY, Bundle
from tablegate.functions.names import matches_any
from tablegate.functions.sql import typed_literal, is_in
from tablegate.functions.values import INTEGER_LIMITS
from tablegate.operators.frames import (
    aggregate,
    define,
    skew_join,
    missing_keys,
    union_all,
    union_allow_missing,
)
from tablegate.operators.keys import referenced_ids
from tablegate.runtime import materialize, materialize_if_any, materialize_together

# Default configuration: fallback values for foreign keys, and the columns that the target populates itself.
DEFAULT_FOREIGN_KEYS = {"dataset_contacts": {"contact_type_id": 2, "contact_id": 1}}
DROPPED_COLUMNS = ("date_updated", "*_uuid")

Step = Callable[[Bundle], Bundle]


class Rule(ABC):
    """A repair step that reports its changes. Plain bundle-to-bundle functions are valid steps but are not logged."""

    name: ClassVar[str]

    def __call__(self, bundle: Bundle) -> Bundle:
        return self.apply(bundle)[0]

    @abstractmethod
    def apply(self, bundle: Bundle) -> tuple[Bundle, DataFrame]:
        """Return the repaired bundle and a row with ``submission_id, table_name`` per changed value, row or column."""


@dataclass(frozen=True)
class AddMissingKey(Rule):
    """Add a missing primary key column as all nulls, which marks every row in the table as new."""

    name = "add_missing_pk"

    def apply(self, bundle: Bundle) -> tuple[Bundle, DataFrame]:
        key = bundle.catalog.pk_name()
        lacks_pk = f"NOT array_contains(columns, {key})"
        return bundle.with_columns(
            f"if({lacks_pk}, array_append(columns, {key}), columns)"
        ), bundle.tables.where(lacks_pk)


@dataclass(frozen=True)
class FillDefaultForeignKeys(Rule):
    """Fill missing or empty foreign keys in submitted rows with the defaults given as ``{table: {column: id}}``."""

    name = "fill_default_fk"
    defaults: Mapping[str, Mapping[str, int]] = field(
        default_factory=DEFAULT_FOREIGN_KEYS.copy
    )

    def apply(self, bundle: Bundle) -> tuple[Bundle, DataFrame]:
        has_defaults = f"{is_in('table_name', self.defaults)} AND row_no IS NOT NULL"
        entries = {
            table: [
                {"column_name": name, "text": str(value)}
                for name, value in columns.items()
            ]
            for table, columns in self.defaults.items()
        }
        defaults = f"{typed_literal(entries, 'map<string, array<struct<column_name: string, text: string>>>')}[table_name]"
        default_values = bundle.rows.where(has_defaults).selectExpr(
            *ROW_KEY, f"inline({defaults})", "'number' AS kind"
        )
        filled = materialize_if_any(
            default_values.join(
                bundle.values.where(has_defaults), VALUE_KEY, "left_anti"
            )
        )
        updated_bundle = bundle.with_columns(
            f"coalesce(array_union(columns, {defaults}.column_name), columns)"
        )
        return updated_bundle.with_added_values(filled), filled


@dataclass(frozen=True)
class AddMissingParents(Rule):
    """Create referenced parent tables that were not submitted, treating the referenced ids as public ids."""

    name = "add_missing_parents"
    include: Sequence[str] | None = None
    exclude: Sequence[str] = ()

    def apply(self, bundle: Bundle) -> tuple[Bundle, DataFrame]:
        excluded = bundle.catalog.select(self.exclude)
        allowed = [
            table.table_name
            for table in bundle.catalog.select(self.include)
            if table not in excluded
        ]
        # A null id is a sentinel for the table itself, so one shuffle finds both the missing tables and their rows.
        referenced = define(
            referenced_ids(bundle, allowed), id="explode(array(id, NULL))"
        ).distinct()
        missing = materialize_if_any(
            skew_join(referenced, bundle.tables, TABLE_KEY, "left_anti")
        )
        identities = missing.where("id IS NOT NULL")
        new_tables = define(
            missing.where("id IS NULL").select(TABLE_KEY), columns=bundle.id_columns()
        )
        return (
            replace(
                bundle, tables=bundle.tables.unionByName(new_tables)
            ).with_identities(identities),
            identities,
        )


@dataclass(frozen=True)
class CastIntegers(Rule):
    """Normalize ids in integer columns to plain integers. Other text is left unchanged for validation to report."""

    name = "cast_to_catalog"

    def apply(self, bundle: Bundle) -> tuple[Bundle, DataFrame]:
        int_columns = bundle.catalog.column_names(
            lambda column: column.data_type in INTEGER_LIMITS
        )
        flagged = define(
            bundle.values,
            whole=f"id IS NOT NULL AND (column_name = '{SYSTEM_ID}' OR array_contains({int_columns}, column_name))",
        )
        values = define(
            flagged,
            text="if(whole, string(id), text)",
            kind="if(whole, 'number', kind)",
        ).drop("whole")
        return replace(bundle, values=values), flagged.where(
            "whole AND string(id) != text"
        )


@dataclass(frozen=True)
class BackfillSystemId(Rule):
    """Backfill empty system ids from the primary key in tables that have a system id column."""

    name = "backfill_system_id"

    def apply(self, bundle: Bundle) -> tuple[Bundle, DataFrame]:
        has_pk_only = "has_key AND NOT has_system_id"
        tables = bundle.tables.selectExpr(
            *TABLE_KEY, f"array_contains(columns, '{SYSTEM_ID}') AS fillable"
        )
        keys = bundle.values.where("is_key").select(*ROW_KEY, "text", "kind")
        candidates = materialize_if_any(
            skew_join(bundle.rows.where(has_pk_only), tables, TABLE_KEY).join(
                keys, ROW_KEY
            )
        )
        updated = define(
            candidates,
            system_id="if(fillable, public_id, NULL)",
            has_system_id="fillable",
        )
        rows = bundle.rows.where(f"NOT ({has_pk_only})").union(
            updated.select(bundle.rows.columns)
        )
        filled = define(candidates.where("fillable"), column_name=f"'{SYSTEM_ID}'")
        return replace(bundle.with_added_values(filled), rows=rows), filled


@dataclass(frozen=True)
class CompleteLookupKeys(Rule):
    """Append identity rows to submitted lookup tables for any referenced ids they are missing."""

    name = "complete_lookup_keys"

    def apply(self, bundle: Bundle) -> tuple[Bundle, DataFrame]:
        catalog = bundle.catalog
        existing_ids = bundle.rows.where(catalog.is_lookup()).selectExpr(
            *TABLE_KEY, "system_id AS id"
        )
        missing_ids = missing_keys(
            referenced_ids(bundle, catalog.lookup_names),
            existing_ids,
            existing_ids.columns,
        )
        identities = materialize_if_any(
            skew_join(missing_ids, self.tables(bundle), TABLE_KEY, "left_semi")
        )
        return bundle.with_identities(identities), identities

    def tables(self, bundle: Bundle) -> DataFrame:
        """Return the tables this rule applies to: lookups that have a system id column."""
        return bundle.tables.where(
            f"{bundle.catalog.is_lookup()} AND array_contains(columns, '{SYSTEM_ID}')"
        )


@dataclass(frozen=True)
class DropColumns(Rule):
    """Drop columns whose full name matches any of the glob patterns."""

    name = "drop_ignored_columns"
    patterns: Sequence[str] = DROPPED_COLUMNS

    def apply(self, bundle: Bundle) -> tuple[Bundle, DataFrame]:
        matches = matches_any("column_name", self.patterns)
        pruned = bundle.with_columns(f"filter(columns, column_name -> NOT {matches})")
        values = bundle.values.where(f"NOT {matches}")
        id_columns = {
            SYSTEM_ID,
            *(table.pk_name for table in bundle.catalog.tables),
        } - {None}
        drops_ids = any(
            fnmatchcase(name, pattern)
            for name in id_columns
            for pattern in self.patterns
        )
        dropped = define(bundle.tables, column_name="explode(columns)").where(matches)
        return (
            pruned.with_values(values) if drops_ids else replace(pruned, values=values)
        ), dropped


@dataclass(frozen=True)
class PruneUnchangedLookups(Rule):
    """Prune lookups with no new rows to their two id columns, so that stale copies cannot fail validation."""

    name = "prune_unchanged_lookups"

    def apply(self, bundle: Bundle) -> tuple[Bundle, DataFrame]:
        flagged = materialize(self._flag_unchanged(bundle))
        tables = flagged.selectExpr(
            *TABLE_KEY,
            f"if(unchanged, array_intersect(columns, {bundle.id_columns()}), columns) AS columns",
        )
        dropped = flagged.where("unchanged").selectExpr(
            *TABLE_KEY,
            f"explode(array_except(columns, {bundle.id_columns()})) AS column_name",
        )
        is_prunable = f"in_lookup AND NOT is_key AND column_name != '{SYSTEM_ID}'"
        retained_values = skew_join(
            bundle.values.where(is_prunable), dropped, dropped.columns, "left_anti"
        )
        # The rows are narrow and read many times, so this final write also consolidates the earlier rules' additions.
        retained_values, rows = materialize_together(retained_values, bundle.rows)
        values = bundle.values.where(f"NOT ({is_prunable})").unionByName(
            retained_values
        )
        return replace(bundle, tables=tables, rows=rows, values=values), dropped

    def _flag_unchanged(self, bundle: Bundle) -> DataFrame:
        """Return the tables, with ``unchanged`` set for lookups in which every row has a primary key."""
        catalog = bundle.catalog
        new_rows = bundle.rows.where(
            f"{catalog.is_lookup()} AND NOT has_key"
        ).selectExpr(*TABLE_KEY, "true AS has_new")
        is_lookup_with_pk = f"{catalog.is_lookup()} AND coalesce(array_contains(columns, {catalog.pk_name()}), false)"
        combined = union_allow_missing([bundle.tables, new_rows])
        tables = aggregate(
            combined,
            TABLE_KEY,
            columns="any_value(columns, true)",
            has_new="any(has_new)",
        )
        return tables.selectExpr(
            *TABLE_KEY,
            "columns",
            f"{is_lookup_with_pk} AND has_new IS NULL AS unchanged",
        )


@dataclass(frozen=True)
class AssignProvisionalIds(Rule):
    """Assign each new lookup row its negated system id as a temporary public id.

    Not in the default rules: a row with any public id is treated as existing, so its fields are not exported.
    """

    name = "provisional_ids"

    def apply(self, bundle: Bundle) -> tuple[Bundle, DataFrame]:
        catalog = bundle.catalog
        is_new_lookup_row = (
            f"{catalog.is_lookup()} AND NOT has_key AND system_id IS NOT NULL"
        )
        lookups_with_pk = self.tables(bundle).selectExpr(*TABLE_KEY, "true AS keyed")
        updated = materialize(
            define(
                skew_join(
                    bundle.rows.where(is_new_lookup_row),
                    lookups_with_pk,
                    TABLE_KEY,
                    "left",
                ),
                public_id="if(keyed, try_subtract(0L, system_id), NULL)",
                has_key="keyed IS NOT NULL",
            ).select(bundle.rows.columns)
        )
        assigned = define(
            updated.where("has_key"),
            column_name=catalog.pk_name(),
            text="string(-CAST(system_id AS decimal(20)))",
            kind="'number'",
        )
        rows = bundle.rows.where(f"NOT ({is_new_lookup_row})").union(updated)
        return replace(bundle.with_added_values(assigned), rows=rows), assigned

    def tables(self, bundle: Bundle) -> DataFrame:
        """Return the tables this rule applies to: lookups that have their primary key column."""
        catalog = bundle.catalog
        return bundle.tables.where(
            f"{catalog.is_lookup()} AND array_contains(columns, {catalog.pk_name()})"
        )


DEFAULT_RULES: tuple[Rule, ...] = (
    AddMissingKey(),
    FillDefaultForeignKeys(),
    AddMissingParents(),
    CastIntegers(),
    BackfillSystemId(),
    CompleteLookupKeys(),
    DropColumns(),
    PruneUnchangedLookups(),
)


def repair(bundle: Bundle, rules: Sequence[Step] = DEFAULT_RULES) -> Bundle:
    """Apply the rules in order. Omit a rule to disable it, or add any bundle-to-bundle function as a custom step."""
    bundle = bundle.stored()
    for rule in rules:
        bundle = rule(bundle)
    return bundle


def repair_with_log(
    bundle: Bundle, rules: Sequence[Step] = DEFAULT_RULES
) -> tuple[Bundle, DataFrame]:
    """Like :func:`repair`, but also return a change log with ``submission_id, table_name, rule, n_changed``."""
    bundle = bundle.stored()
    change_logs = [bundle.tables.selectExpr(*TABLE_KEY, "'' AS rule").limit(0)]
    for rule in rules:
        if isinstance(rule, Rule):
            bundle, changes = rule.apply(bundle)
            change_logs.append(changes.selectExpr(*TABLE_KEY, f"'{rule.name}' AS rule"))
        else:
            bundle = rule(bundle)
    return bundle, aggregate(
        union_all(change_logs), [*TABLE_KEY, "rule"], n_changed="count(*)"
    )
