from __future__ import annotations

from dataclasses import replace

import pytest

from tablegate import Bundle, Policy, ValidationError, repair, validate
from tablegate.operators import checks, row_checks
from tablegate.operators.profile import profile_columns, build_full_profile
from tablegate.plans.checking import check_cells
from tablegate.queries.inputs import Inputs
from tests import samples
from tests.helpers import collect_multiset, executed_plan, create_df, collect_sorted

FINDING_COLUMNS = ("table_name", "column_name", "code", "severity")


def test_reports_findings_only_for_invalid_submission(spark, catalog):
    valid_sheets = {
        "regions": [["system_id", "region_id"], [7, 7]],
        "sites": [
            ["system_id", "site_id", "site_name", "region_id", "latitude"],
            [1, None, "Bog", 7, 63.5],
        ],
    }
    invalid_sheets = {
        "change_log": [["note"]],
        "sites": [
            ["system_id", "site_id", "site_name", "region_id", "Latitude"],
            [1, -1, None, None, 1],
            [1, 5, None],
        ],
        "field_finds": [
            ["system_id", "site_id", "specimens"],
            [None, None, "few"],
            [2, None, 1.5],
        ],
    }
    findings = validate(
        Bundle.from_cells(
            samples.cells(spark, {1: valid_sheets, 2: invalid_sheets}), catalog
        )
    )
    assert collect_sorted(findings, "submission_id", "passed", *FINDING_COLUMNS) == [
        (2, False, *finding)
        for finding in [
            ("change_log", "", "key_column_absent", "error"),
            ("change_log", "", "no_key_in_catalog", "error"),
            ("change_log", "system_id", "system_id_absent", "error"),
            ("field_finds", "find_id", "key_column_absent", "error"),
            ("field_finds", "find_id", "missing_required", "error"),
            ("field_finds", "found_on", "missing_nullable", "info"),
            ("field_finds", "site_id", "fk_all_null", "error"),
            ("field_finds", "site_id", "fk_has_nulls", "error"),
            ("field_finds", "specimens", "not_integer", "error"),
            ("field_finds", "specimens", "not_numeric", "error"),
            ("field_finds", "specimens", "type_clash", "warning"),
            ("field_finds", "system_id", "system_id_missing", "error"),
            ("field_finds", "taxon_id", "fk_column_absent", "info"),
            ("field_finds", "taxon_id", "fk_column_absent", "warning"),
            ("field_finds", "taxon_id", "missing_nullable", "info"),
            ("sites", "Latitude", "extra_column", "warning"),
            ("sites", "latitude", "missing_nullable", "info"),
            ("sites", "region_id", "parent_absent", "warning"),
            ("sites", "site_name", "required_value_null", "error"),
            ("sites", "system_id", "system_id_repeated", "error"),
        ]
    ]


def test_custom_checks_and_ignore_patterns(spark, catalog):
    bundle = Bundle.from_cells(samples.cells(spark, {1: samples.VALID_SHEETS}), catalog)
    half_empty_check = checks.Check(
        "half_empty",
        "info",
        "present AND NOT ignored AND 2 * n_nulls >= n_rows",
        "'Sparse'",
    )
    findings = validate(
        bundle, [half_empty_check, row_checks.orphan_keys], ignore=["*_id"]
    )
    assert collect_sorted(findings, *FINDING_COLUMNS, "message", "passed") == [
        ("field_finds", "site_id", "orphan_keys", "warning", "orphan keys", True),
        ("sites", "latitude", "half_empty", "info", "Sparse", True),
    ]
    assert collect_sorted(validate(bundle, [row_checks.orphan_keys]), "code") == [
        ("orphan_keys",)
    ]


def test_fail_on_errors_writes_findings_before_raising(spark, catalog, store):
    with pytest.raises(ValidationError, match="1 submission"):
        check_cells(
            store,
            catalog,
            samples.cells(spark, {1: samples.INVALID_SHEETS}),
            Policy(rules=(), fail_on_errors=True),
        )
    assert collect_sorted(
        store.findings.read().where("severity = 'error'"), "code"
    ) == [
        ("required_value_null",),
        ("system_id_repeated",),
    ]


def test_offending_values_are_limited_before_shuffle(spark, catalog):
    bundle = samples.bundle(
        spark, catalog, field_finds=[["specimens"], *([f"x{n:03}"] for n in range(500))]
    )
    findings = row_checks.invalid_numbers(bundle)
    assert ", 101, Partial" in executed_plan(findings)
    assert collect_sorted(findings, "n_rows", "offenders") == [
        (500, " ".join(f"x{n:03}" for n in range(500))[:200])
    ]


def test_required_key_column_rejects_nulls_when_not_marked_as_primary_key(
    spark, catalog
):
    regions = catalog.find("regions")
    regions_without_pk = replace(
        regions,
        columns=tuple(replace(column, is_pk=False) for column in regions.columns),
    )
    sheet = [
        ["system_id", "region_id", "region_name"],
        [1, 5, "North"],
        [2, None, "South"],
    ]
    bundle = samples.bundle(
        spark, replace(catalog, tables=(regions_without_pk,)), regions=sheet
    )
    assert collect_sorted(
        checks.run_checks(bundle, checks.REQUIRED_VALUES), "column_name", "n_rows"
    ) == [("region_id", 1)]


def test_summary_counts_submission_as_blocked_when_all_errors_are_in_one_column(spark):
    schema = "submission_id bigint, table_name string, column_name string, code string, severity string"
    rows = [
        (1, "sites", "region_id", "fk_all_null", "error"),
        (1, "sites", "region_id", "fk_has_nulls", "error"),
        (1, "sites", "Latitude", "extra_column", "warning"),
        (2, "sites", "region_id", "fk_has_nulls", "error"),
        (2, "taxa", "species", "missing_required", "error"),
    ]
    assert collect_sorted(
        checks.summarize_findings(create_df(spark, schema, rows)),
        "code",
        "n_submissions",
        "n_blocked",
    ) == [
        ("extra_column", 1, 0),
        ("fk_all_null", 1, 1),
        ("fk_has_nulls", 2, 1),
        ("missing_required", 1, 0),
    ]


def test_stored_messages_include_offending_values(spark, catalog, store):
    sheet = [
        ["system_id", "specimens"],
        [1, "few"],
        ["01", 1.5],
        [2, "few"],
        [3, "many"],
    ]
    check_cells(
        store,
        catalog,
        samples.cells(spark, {1: {"field_finds": sheet}}),
        Policy(rules=()),
    )
    assert collect_sorted(
        store.offenders.read(), "code", "offender", "n_rows", "first_row_no"
    ) == [
        ("not_integer", "1.5", 1, 3),
        ("not_numeric", "few", 2, 2),
        ("not_numeric", "many", 1, 5),
        ("system_id_repeated", "1", 2, 2),
    ]
    assert collect_sorted(
        store.findings.read().where("contains(message, ': ')"), "message"
    ) == [
        ("1 number(s) are not whole or do not fit smallint; see row 3: 1.5",),
        ("2 rows share their system id with another row: 1",),
        ("3 value(s) are not numbers; see row 2: few many",),
    ]


def test_full_profile_matches_column_profile(spark, data_dir):
    bundle = repair(Inputs(spark, str(data_dir / "sf0.001")).bundle())
    column_profile = profile_columns(bundle)
    assert collect_multiset(
        build_full_profile(bundle).select(column_profile.columns)
    ) == collect_multiset(column_profile)
