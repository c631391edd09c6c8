from __future__ import annotations

from tablegate import Bundle, Store, Target
from tablegate.plans.allocation import allocate_ids, validate_helper_cells
from tablegate.plans.sequences import ids_above_high_water_mark, reserve_ids
from tests import samples
from tests.helpers import data_files, create_df, collect_sorted, get_plan_metrics

HEADER = ["(system_id, species, is_extinct)"]
# The third cell is malformed on purpose.
CELLS = ["(2, 'Tor''s, red', true),", "(1, 'Betula', NULL)", "(3, 'cut", "(1, x, y)"]
FIRST_SUBMISSIONS = {5: {"taxa_sheet": [HEADER, *zip(CELLS)]}}
LATER_SUBMISSIONS = {
    4: {
        "taxa_sheet": [HEADER, ["(1, Salix, false)"]],
        "regions": [["(system_id, region_name)"], ["(9, North)"]],
    }
}


def test_allocates_unused_contiguous_ids_and_is_idempotent(spark, catalog, store):
    target_keys_df = create_df(
        spark,
        "table_name string, public_id bigint",
        [("taxa", 40), ("sites", 900), ("regions", -3)],
    )

    def run_allocation(submissions) -> list[tuple]:
        cells = validate_helper_cells(
            store, Bundle.from_cells(samples.cells(spark, submissions), catalog)
        )
        allocations_df = allocate_ids(store, catalog, cells, target_keys_df)
        return collect_sorted(
            allocations_df, "table_name", "public_id", "submission_id", "system_id"
        )

    assert run_allocation(FIRST_SUBMISSIONS) == [("taxa", 41, 5, 1), ("taxa", 42, 5, 2)]
    all_allocations = run_allocation(FIRST_SUBMISSIONS | LATER_SUBMISSIONS)
    assert all_allocations == [
        ("regions", 1, 4, 9),
        ("taxa", 41, 5, 1),
        ("taxa", 42, 5, 2),
        ("taxa", 43, 4, 1),
    ]
    files_before = data_files(store.path)
    assert (
        run_allocation(FIRST_SUBMISSIONS | LATER_SUBMISSIONS) == all_allocations
        and data_files(store.path) == files_before
    )

    taxa_df = store.lookup_table(catalog.find("taxa")).read()
    assert collect_sorted(taxa_df, "taxon_id", "species", "is_extinct") == [
        (41, "Betula", None),
        (42, "Tor's, red", True),
        (43, "Salix", False),
    ]
    assert collect_sorted(store.malformed_cells.read()) == [(5, "taxa", 4, "(3, 'cut")]


def test_reserved_ranges_are_disjoint_and_reruns_scan_only_above_high_water_mark(
    spark, catalog, store, monkeypatch
):
    target = Target(spark, f"{store.path}-target", catalog)

    def insert_taxa(start: int, stop: int) -> None:
        target.adopt(
            spark.range(start, stop).selectExpr(
                "'taxa' AS table_name", "id AS public_id"
            )
        )

    def count_scanned_rows() -> int:
        return sum(
            get_plan_metrics(
                ids_above_high_water_mark(target.keys(), store.public_id_marks()),
                "Scan",
                "numOutputRows",
            )
        )

    insert_taxa(1, 50_001)
    initial_ranges = reserve_ids(store, {"taxa": 3, "sites": 2}, target.keys())
    assert initial_ranges == {"taxa": range(50_001, 50_004), "sites": range(1, 3)}
    monkeypatch.delattr(Store, "allocated_ids")
    assert count_scanned_rows() == 0 and reserve_ids(
        store, {"taxa": 1}, target.keys()
    ) == {"taxa": range(50_004, 50_005)}
    insert_taxa(70_000, 70_002)
    assert count_scanned_rows() == 2 and reserve_ids(
        store, {"taxa": 1}, target.keys()
    ) == {"taxa": range(70_002, 70_003)}
    assert store.public_id_marks() == {"taxa": 70_002, "sites": 2}
