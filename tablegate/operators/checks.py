"""Standard data quality checks and the validation functions that run them.

Each check is a predicate on the column profile (see :func:`tablegate.operators.profile.profile_columns`), so all
checks run in a single pass over the profile without scanning the underlying rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablegate.bundle import COLUMN_KEY, SYSTEM_ID, Bundle
from tablegate.functions.sql import literal, is_in
from tablegate.functions.values import TIME_TYPES
from tablegate.operators.frames import aggregate, define, union_all
from tablegate.operators.profile import profile_columns, build_full_profile

FINDING_KEY = [*COLUMN_KEY, "code", "severity"]

ERROR, WARNING, INFO = "error", "warning", "info"


@dataclass(frozen=True)
class Check:
    """A rule that reports every profiled column matching a condition.

    ``condition``, ``message`` and ``n_rows`` are SQL expressions evaluated against the profile.
    """

    code: str
    severity: str
    condition: str
    message: str
    n_rows: str = "NULL"


# A check that needs row-level data. It returns the FINDING_KEY columns and an optional message column.
RowCheck = Callable[[Bundle], DataFrame]

# Inferred value types that are compatible with each catalog type.
_TYPE_MATCHES = f"""CASE
    WHEN data_type = 'bigint' THEN found_type = 'integer'
    WHEN data_type IN ('smallint', 'integer', 'numeric') THEN found_type IN ('integer', 'float')
    WHEN {is_in("data_type", TIME_TYPES)} THEN found_type IN ('datetime', 'text')
    WHEN data_type = 'boolean' THEN found_type = 'boolean'
    ELSE found_type = 'text' END"""
_IS_CHECKED = "in_catalog AND NOT ignored"
# Skip foreign key checks for empty tables and for lookup tables whose rows all exist in the target already.
_IS_ACTIVE_FK = (
    "is_fk AND NOT ignored AND n_rows > 0 AND NOT (is_lookup AND n_without_key = 0)"
)
# A table with only the two id columns maps system ids to public ids, so no other columns are expected.
_FULL_TABLE = "NOT ignored AND NOT ids_only"
_SYSTEM_ID = f"column_name = '{SYSTEM_ID}'"

COLUMN_TYPES = (
    Check(
        "type_clash",
        WARNING,
        f"{_IS_CHECKED} AND NOT {_TYPE_MATCHES}",
        "concat('Holds ', found_type, ' values, but is declared as ', data_type)",
    ),
)

NUMERIC_VALUES = (
    Check(
        "not_numeric",
        ERROR,
        f"{_IS_CHECKED} AND n_not_numeric > 0",
        "concat_ws('; see row ', n_not_numeric || ' value(s) are not numbers', string(first_not_numeric))",
        "n_not_numeric",
    ),
    Check(
        "not_integer",
        ERROR,
        f"{_IS_CHECKED} AND n_not_integer > 0",
        """concat_ws('; see row ',
            n_not_integer || ' number(s) are not whole or do not fit ' || data_type, string(first_not_integer))""",
        "n_not_integer",
    ),
)

PRIMARY_KEY = (
    Check(
        "key_column_absent",
        ERROR,
        "is_key AND (pk_name IS NULL OR NOT present)",
        "'The key column is absent'",
    ),
    Check(
        "no_key_in_catalog",
        ERROR,
        "is_key AND NOT catalog_has_pk",
        "'The catalog marks no key for this table'",
    ),
)

DUPLICATE_SYSTEM_ID = Check(
    "system_id_repeated",
    ERROR,
    f"{_SYSTEM_ID} AND n_sharing_system_id > 0",
    "concat(n_sharing_system_id, ' rows share their system id with another row')",
    "n_sharing_system_id",
)
SYSTEM_IDS = (
    Check(
        "system_id_absent",
        ERROR,
        f"{_SYSTEM_ID} AND NOT present",
        "'The system id column is absent'",
        "n_rows",
    ),
    Check(
        "system_id_missing",
        ERROR,
        f"{_SYSTEM_ID} AND present AND n_without_system_id > 0",
        "concat(n_without_system_id, ' row(s) have no system id')",
        "n_without_system_id",
    ),
    DUPLICATE_SYSTEM_ID,
)

ID_COLUMNS = (
    Check(
        "id_without_constraint",
        WARNING,
        f"{_IS_CHECKED} AND endswith(column_name, '_id') AND NOT is_pk AND NOT is_fk",
        "'Is named like an id, but is neither key nor foreign key'",
    ),
)

_REQUIRED_FK_ABSENT = Check(
    "fk_column_absent",
    ERROR,
    f"{_IS_ACTIVE_FK} AND required AND NOT present",
    "'Required foreign key is absent'",
    "n_rows",
)
_OPTIONAL_FK_ABSENT = f"{_IS_ACTIVE_FK} AND NOT required AND NOT present"
_PARENT_ABSENT = f"{_IS_ACTIVE_FK} AND present AND NOT parent_submitted"
_PARENT_MESSAGE = "concat_ws(' ', 'Parent table', parent_table, 'was not submitted')"

FOREIGN_KEY_VALUES = (
    _REQUIRED_FK_ABSENT,
    Check(
        "fk_column_absent",
        INFO,
        _OPTIONAL_FK_ABSENT,
        "'Optional foreign key is absent and stays empty'",
        "n_rows",
    ),
    Check(
        "fk_has_nulls",
        ERROR,
        f"{_IS_ACTIVE_FK} AND required AND present AND n_nulls > 0",
        "concat('Required foreign key is empty in ', n_nulls, ' row(s)')",
        "n_nulls",
    ),
    Check(
        "fk_all_null",
        ERROR,
        f"{_IS_ACTIVE_FK} AND required AND present AND n_values = 0",
        "'Required foreign key is empty in every row'",
        "n_nulls",
    ),
)

FOREIGN_KEY_TARGETS = (
    _REQUIRED_FK_ABSENT,
    Check(
        "fk_column_absent",
        WARNING,
        _OPTIONAL_FK_ABSENT,
        "'Optional foreign key is absent, so no row has a parent'",
    ),
    Check(
        "parent_absent",
        ERROR,
        f"{_PARENT_ABSENT} AND (required OR n_values > 0)",
        _PARENT_MESSAGE,
    ),
    Check(
        "parent_absent",
        WARNING,
        f"{_PARENT_ABSENT} AND NOT required AND n_values = 0",
        _PARENT_MESSAGE,
    ),
)

COLUMNS = (
    Check(
        "missing_required",
        ERROR,
        f"{_FULL_TABLE} AND required AND NOT present",
        "'Required column is absent'",
    ),
    Check(
        "missing_nullable",
        INFO,
        f"{_FULL_TABLE} AND in_catalog AND NOT required AND NOT present",
        "'Optional column is absent'",
    ),
    Check(
        "extra_column",
        WARNING,
        f"{_FULL_TABLE} AND present AND NOT in_catalog AND NOT {_SYSTEM_ID}",
        "'Is not in the catalog and will not be imported'",
    ),
)

REQUIRED_VALUES = (
    Check(
        "required_value_null",
        ERROR,
        f"{_IS_CHECKED} AND present AND n_inserted_nulls > 0",
        "concat('Required value is empty in ', n_inserted_nulls, ' new row(s)')",
        "n_inserted_nulls",
    ),
)

# Opt-in checks for closed vocabularies. Not included in STANDARD_CHECKS.
NO_NEW_LOOKUPS = (
    Check(
        "lookup_key_absent",
        ERROR,
        "is_lookup AND is_key AND NOT present",
        "'Lookup has no key column'",
        "n_rows",
    ),
    Check(
        "new_lookup_rows",
        ERROR,
        "is_lookup AND is_key AND present AND n_without_key > 0",
        "concat('Lookup brings ', n_without_key, ' new row(s)')",
        "n_without_key",
    ),
)

STANDARD_CHECKS = (
    *COLUMN_TYPES,
    *NUMERIC_VALUES,
    *PRIMARY_KEY,
    *SYSTEM_IDS,
    *ID_COLUMNS,
    *FOREIGN_KEY_VALUES,
    *FOREIGN_KEY_TARGETS,
    *COLUMNS,
    *REQUIRED_VALUES,
)


def run_checks(
    bundle: Bundle, checks: Iterable[Check], ignore: Sequence[str] | None = None
) -> DataFrame:
    """Run the checks and return one row per finding.

    Each row contains the column profile plus ``code``, ``severity``, ``message`` and the check's ``n_rows``.
    """
    return _evaluate_checks(profile_columns(bundle, ignore), checks)


def validate(
    bundle: Bundle,
    checks: Sequence[Check | RowCheck] = STANDARD_CHECKS,
    ignore: Sequence[str] | None = None,
) -> DataFrame:
    """Run all checks and return the distinct findings, each with a ``message`` and its submission's ``passed`` flag.

    A submission passes if it has no errors. ``ignore`` overrides the catalog's patterns for ignored columns.
    """
    return with_passed_flag(distinct_findings(bundle, checks, ignore))


def with_passed_flag(findings: DataFrame) -> DataFrame:
    """Add a ``passed`` column that is true if the finding's submission has no errors."""
    # Window partitions stay small regardless of submission size: each column has at most a few distinct findings.
    return define(
        findings,
        passed=f"bool_and(severity != '{ERROR}') OVER (PARTITION BY submission_id)",
    )


def distinct_findings(
    bundle: Bundle,
    checks: Sequence[Check | RowCheck],
    ignore: Sequence[str] | None,
    duplicate_ids: DataFrame | None = None,
) -> DataFrame:
    """Return the same findings as :func:`validate`, without the ``passed`` column.

    Pass ``duplicate_ids`` to reuse precomputed duplicate system ids.
    """
    profile_checks = list(
        dict.fromkeys(check for check in checks if isinstance(check, Check))
    )
    reports = [check(bundle) for check in checks if not isinstance(check, Check)]
    findings = union_all(
        map(
            _as_findings,
            [
                _evaluate_checks(
                    build_full_profile(bundle, ignore, duplicate_ids), profile_checks
                ),
                *reports,
            ],
        )
    )
    needs_dedup = reports or len(
        {(check.code, check.severity) for check in profile_checks}
    ) < len(profile_checks)
    return (
        aggregate(findings, FINDING_KEY, message="min(message)")
        if needs_dedup
        else findings
    )


def summarize_findings(findings: DataFrame) -> DataFrame:
    """Count the submissions that each distinct finding affects (``n_submissions``) and blocks (``n_blocked``).

    One mistake often triggers several errors, so an error counts as blocking if all of the submission's errors are
    in the same column, meaning that fixing that column would let the submission pass.
    """
    error_location = (
        f"CASE WHEN severity = '{ERROR}' THEN struct(table_name, column_name) END"
    )
    min_location, max_location = (
        f"{agg}({error_location}) OVER (PARTITION BY submission_id)"
        for agg in ("min", "max")
    )
    return aggregate(
        define(findings, in_one_column=f"{min_location} = {max_location}"),
        FINDING_KEY[1:],
        n_submissions="count(*)",
        n_blocked=f"count_if(severity = '{ERROR}' AND in_one_column)",
    )


def _evaluate_checks(profile: DataFrame, checks: Iterable[Check]) -> DataFrame:
    checks = list(dict.fromkeys(checks))

    def select_for_failed_check(exprs: Iterable[str]) -> str:
        return f"elt(failed, {', '.join([*exprs, 'NULL'])})"

    check_exprs = (
        f"if({check.condition}, {index}, 0)"
        for index, check in enumerate(checks, start=1)
    )
    # filter() opts out of whole-stage codegen, which would compile all conditions into one method too large to JIT.
    failed_indices = (
        f"filter(array({', '.join([*check_exprs, '0'])}), number -> number > 0)"
    )
    return define(
        define(profile, failed=f"explode({failed_indices})"),
        code=select_for_failed_check(literal(check.code) for check in checks),
        severity=select_for_failed_check(literal(check.severity) for check in checks),
        message=select_for_failed_check(check.message for check in checks),
        n_rows=f"bigint(array({', '.join(['NULL', *(check.n_rows for check in checks)])})[failed])",
    ).drop("failed")


def _as_findings(report: DataFrame) -> DataFrame:
    defaults = {"column_name": "''", "message": "replace(code, '_', ' ')"}
    with_defaults = define(
        report,
        **{name: sql for name, sql in defaults.items() if name not in report.columns},
    )
    return with_defaults.select(*FINDING_KEY, "message")
