"""Extract subsets of related rows from submissions, for trial imports and regional extracts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablegate.bundle import ROW_KEY, SYSTEM_ID, TABLE_KEY, Bundle, select_catalog_cells
from tablegate.catalog import Catalog
from tablegate.functions.sql import literal, is_in
from tablegate.operators.frames import (
    aggregate,
    define,
    skew_join,
    no_broadcast,
    union_all,
)
from tablegate.operators.graph import find_reachable_nodes
from tablegate.operators.keys import foreign_key_values
from tablegate.operators.reduction import apply_bloom_filter
from tablegate.runtime import materialize


@dataclass(frozen=True)
class Link:
    """A traversal step that selects ``target`` rows related to selected ``source`` rows by foreign key ``column``.

    The column belongs to the target by default, or to the source when ``upward`` is set. ``limit`` keeps only
    the first N matches per submission.
    """

    source: str
    column: str
    target: str
    upward: bool = False
    limit: int | None = None


# Traverses from a site to two of its samples, their measurements, and the parent datasets and projects.
SITE_SLICE = (
    Link("sites", "site_id", "site_locations"),
    Link("sites", "site_id", "site_references"),
    Link("sites", "site_id", "sample_groups"),
    Link("sample_groups", "sample_group_id", "physical_samples", limit=2),
    Link("physical_samples", "physical_sample_id", "sample_notes"),
    Link("physical_samples", "physical_sample_id", "analysis_entities"),
    Link("analysis_entities", "analysis_entity_id", "abundances"),
    Link("analysis_entities", "analysis_entity_id", "dendro"),
    Link("analysis_entities", "dataset_id", "datasets", upward=True),
    Link("datasets", "dataset_id", "dataset_contacts"),
    Link("datasets", "project_id", "projects", upward=True),
)


def lowest_ids(bundle: Bundle, table_name: str) -> DataFrame:
    """Return each submission's minimum system id in a table as ``submission_id, system_id``."""
    rows = bundle.rows.where(f"table_name = {literal(table_name)}")
    return aggregate(rows, ["submission_id"], system_id="min(system_id)")


def follow_links(
    bundle: Bundle, seeds: DataFrame, links: Sequence[Link] = SITE_SLICE
) -> DataFrame:
    """Follow the links in order and return ``submission_id, table_name, row_no, system_id`` of the selected rows.

    ``seeds`` holds ``submission_id, system_id`` of the starting rows in the first link's source table.
    """
    columns = list(dict.fromkeys([SYSTEM_ID, *(link.column for link in links)]))
    tables = {name for link in links for name in (link.source, link.target)}
    key_values = bundle.values.where(
        f"{is_in('table_name', sorted(tables))} AND {is_in('column_name', columns)}"
    )
    id_exprs = {
        f"id_{n}": f"max(CASE WHEN column_name = {literal(name)} THEN id END)"
        for n, name in enumerate(columns)
    }
    rows = aggregate(key_values.where("row_no IS NOT NULL"), ROW_KEY, **id_exprs).hint(
        "rebalance", "table_name"
    )
    rows = materialize(rows, partition_by=["table_name"])

    def filter_by_ids(table_name: str, id_column: str, ids: DataFrame) -> DataFrame:
        candidates = define(
            rows.where(f"table_name = {literal(table_name)}"), id=id_column
        )
        return skew_join(
            candidates, ids.distinct(), ["submission_id", "id"], "left_semi"
        ).drop("id")

    seed_ids = seeds.selectExpr("submission_id", "system_id AS id")
    selected = {
        links[0].source: materialize(filter_by_ids(links[0].source, "id_0", seed_ids))
    }
    for position, link in enumerate(links):
        foreign_key = f"id_{columns.index(link.column)}"
        source_id, target_id = (
            (foreign_key, "id_0") if link.upward else ("id_0", foreign_key)
        )
        matched = filter_by_ids(
            link.target,
            target_id,
            selected[link.source].selectExpr("submission_id", f"{source_id} AS id"),
        )
        if link.limit is not None:
            ranked = define(
                matched,
                rank="row_number() OVER (PARTITION BY submission_id ORDER BY row_no)",
            )
            matched = ranked.where(f"rank <= {link.limit}").drop("rank")
        if link.target in selected:
            matched = matched.unionByName(selected[link.target]).distinct()
        is_reused = any(
            later_link.source == link.target for later_link in links[position + 1 :]
        )
        selected[link.target] = materialize(matched) if is_reused else matched
    return union_all(selected.values()).selectExpr(*ROW_KEY, "id_0 AS system_id")


def transitive_closure(bundle: Bundle, seeds: DataFrame) -> DataFrame:
    """Return a referentially complete subset: the seed rows, their descendants, and the ancestors of both.

    ``seeds`` and the result hold ``submission_id, table_name, row_no``; the result also has a ``role`` column:
    ``start``, ``descendant`` or ``ancestor``. The traversal runs over ids rather than rows, so rows that share
    an id do not multiply the edges.
    """
    seeds = materialize(seeds.selectExpr(*ROW_KEY, "true AS chosen").distinct())
    submission_ids = seeds.select("submission_id").distinct()
    bundle = bundle.map_frames(
        lambda df: skew_join(df, submission_ids, ["submission_id"], "left_semi")
    )
    references = (
        bundle.rows.where("row_no IS NOT NULL")
        .join(no_broadcast(seeds), ROW_KEY, "left")
        .join(no_broadcast(foreign_key_values(bundle)), ROW_KEY, "left")
        .selectExpr(
            *ROW_KEY,
            "chosen IS NOT NULL AS is_start",
            "system_id",
            "parent_table",
            "key_id",
        )
    )
    return _assign_roles(bundle.catalog, materialize(references))


def filter_sheet_cells(
    sheet_cells: DataFrame, catalog: Catalog, selected_rows: DataFrame
) -> DataFrame:
    """Filter ``sheet_cells`` to the selected rows and the headers of their sheets, preserving the schema.

    A Bloom filter drops nearly all other cells during the scan, so the shuffle scales with the subset, not the input.
    """
    headers = define(selected_rows.select(TABLE_KEY).distinct(), row_no="1L")
    row_keys = selected_rows.select(ROW_KEY).union(headers)
    candidates = apply_bloom_filter(
        select_catalog_cells(sheet_cells, catalog), row_keys, ROW_KEY
    )
    return skew_join(candidates, no_broadcast(row_keys), ROW_KEY, "left_semi").select(
        sheet_cells.columns
    )


def _assign_roles(catalog: Catalog, references: DataFrame) -> DataFrame:
    def node_sql(table: str, system_id: str) -> str:
        fields = (
            f"submission_id, {catalog.table_no(table)} AS table_no, {system_id} AS id"
        )
        return f"CASE WHEN {system_id} IS NOT NULL THEN struct({fields}) END"

    references = define(
        references,
        child=node_sql("table_name", "system_id"),
        parent=node_sql("parent_table", "key_id"),
    )
    is_traversable = f"system_id IS NOT NULL AND key_id IS NOT NULL AND {is_in('table_name', catalog.parent_names)}"
    edges = materialize(references.where(is_traversable).select("child", "parent"))
    same_table_edges = edges.where("child.table_no = parent.table_no")

    def filter_reachable(
        rows: DataFrame, column: str, seeds: DataFrame, upward: bool
    ) -> DataFrame:
        nodes = find_reachable_nodes(
            seeds.where("node IS NOT NULL"), edges, upward, same_table_edges
        )
        return skew_join(
            rows,
            no_broadcast(nodes.selectExpr(f"node AS {column}")),
            [column],
            "left_semi",
        )

    seed_rows = references.where("is_start")
    descendants = filter_reachable(
        references.where("NOT is_start"),
        "parent",
        seed_rows.selectExpr("child AS node"),
        upward=False,
    )
    selected_keys = no_broadcast(seed_rows.unionByName(descendants).select(ROW_KEY))
    selected = materialize(skew_join(references, selected_keys, ROW_KEY, "left_semi"))
    ancestors = filter_reachable(
        references, "child", selected.selectExpr("parent AS node"), upward=True
    )
    ranked = selected.selectExpr(*ROW_KEY, "if(is_start, 1, 2) AS rank").union(
        ancestors.selectExpr(*ROW_KEY, "3 AS rank")
    )
    return aggregate(
        ranked, ROW_KEY, role="elt(min(rank), 'start', 'descendant', 'ancestor')"
    )
