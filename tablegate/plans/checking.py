"""Repair and validate submissions, and store the findings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import takewhile

from pyspark.sql import DataFrame

from tablegate.bundle import Bundle
from tablegate.catalog import Catalog
from tablegate.functions.sql import is_in
from tablegate.operators.checks import (
    ERROR,
    INFO,
    DUPLICATE_SYSTEM_ID,
    STANDARD_CHECKS,
    WARNING,
    Check,
    RowCheck,
    distinct_findings,
    with_passed_flag,
)
from tablegate.operators.frames import aggregate, define, union_all, union_allow_missing
from tablegate.operators.offenders import (
    UNKNOWN_PUBLIC_KEY,
    name_offenders,
    offending_keys,
    offending_values,
    with_key_warnings,
)
from tablegate.operators.repair import (
    DEFAULT_RULES,
    AddMissingParents,
    Step,
    repair,
    repair_with_log,
)
from tablegate.plans.uploads import WORKBOOK, with_submission_ids
from tablegate.runtime import run_concurrently, materialize_together
from tablegate.sources.workbooks import Workbooks, decode_workbooks
from tablegate.store import Batch, Store

UNREADABLE_FILE = "unreadable_file"


class ValidationError(Exception):
    """Raised, after the findings are stored, when ``fail_on_errors`` is set and any submission did not pass."""


@dataclass(frozen=True)
class Policy:
    """Configuration for repairing and validating submissions.

    Attributes:
        rules: the repair steps, in order.
        checks: conditions on the column profile, and functions that return findings.
        ignore: column patterns to exclude from the checks, overriding the catalog's.
        target_keys: ``table_name, public_id`` of the target's rows, used to warn about ids missing from the target.
        log_repairs: also store the number of changes made by each rule.
        fail_on_errors: raise :class:`ValidationError` unless all submissions pass.
    """

    rules: Sequence[Step] = DEFAULT_RULES
    checks: Sequence[Check | RowCheck] = STANDARD_CHECKS
    ignore: Sequence[str] | None = None
    target_keys: DataFrame | None = None
    log_repairs: bool = False
    fail_on_errors: bool = False


@dataclass(frozen=True)
class CheckResult:
    """The result of a validation run: the verdict and repaired tables of every submission."""

    verdicts: Batch
    repaired: Bundle

    @property
    def passed(self) -> Batch:
        return self.verdicts.where("verdict = 'passed'")

    def for_export(self) -> Bundle:
        """Return the repaired bundle with its tables and rows filtered to the submissions that passed.

        Exports join the values with their tables, so filtering the values too would only add a shuffle.
        """
        tables, rows = materialize_together(
            *map(self.passed.keep, (self.repaired.tables, self.repaired.rows))
        )
        return replace(self.repaired, tables=tables, rows=rows)


def load_workbooks(store: Store, catalog: Catalog, uploads: DataFrame) -> Workbooks:
    """Decode workbooks, quarantine the unreadable ones, and record the ignored sheets.

    Uploads without a submission id are assigned one. Files sent before the one with the stored verdict are skipped.
    """
    uploads = with_submission_ids(store, uploads, WORKBOOK)
    workbooks = decode_workbooks(
        uploads, catalog, store.verdicts.read(Batch.mentioned_in(uploads))
    )
    unreadable = define(workbooks.unreadable, part="1", status="'unreadable'")
    ignored = define(workbooks.files, sheet_name="explode(ignored_sheets)")
    run_concurrently(
        store.spark,
        [
            lambda: store.set_aside(unreadable, ["file_name"]),
            lambda: store.ignored_sheets.replace(Batch(workbooks.files), ignored),
        ],
    )
    return workbooks


def check_workbooks(
    store: Store, catalog: Catalog, uploads: DataFrame, policy: Policy = Policy()
) -> CheckResult:
    """Validate uploaded workbooks. An unreadable file produces a single ``unreadable_file`` finding."""
    workbooks = load_workbooks(store, catalog, uploads)
    return _check(
        store,
        Bundle.from_cells(workbooks.cells, catalog),
        workbooks.files.drop("ignored_sheets"),
        policy,
    )


def check_cells(
    store: Store, catalog: Catalog, sheet_cells: DataFrame, policy: Policy = Policy()
) -> CheckResult:
    """Validate submissions whose sheets are already loaded as cells."""
    return _check(
        store,
        Bundle.from_cells(sheet_cells, catalog),
        sheet_cells.select("submission_id"),
        policy,
    )


def _check(
    store: Store, bundle: Bundle, files: DataFrame, policy: Policy
) -> CheckResult:
    """Repair and validate a bundle, and store the findings and verdicts.

    ``files`` has at least one row per submission, with optional ``file_name``, ``sent_at`` and ``error`` columns.
    """
    batch = Batch.mentioned_in(files)
    initial_tasks = [
        lambda: _repair(store, bundle, batch, policy),
        lambda: batch.extent,
    ]
    (repaired, without_parents), _ = run_concurrently(store.spark, initial_tasks)
    offenders = store.offenders.replace_and_read(
        batch, _find_invalid_values(repaired, without_parents, policy), batch.is_narrow
    )
    duplicates = (
        offenders.where(f"code = '{DUPLICATE_SYSTEM_ID.code}'")
        if DUPLICATE_SYSTEM_ID in policy.checks
        else None
    )
    findings = distinct_findings(repaired, policy.checks, policy.ignore, duplicates)
    findings = (
        with_key_warnings(findings, offenders)
        if policy.target_keys is not None
        else findings
    )
    unreadable = (
        _with_error(files)
        .where("error IS NOT NULL")
        .selectExpr(
            "submission_id",
            "'' AS table_name",
            "'' AS column_name",
            f"'{UNREADABLE_FILE}' AS code",
            f"'{ERROR}' AS severity",
            "concat('The file cannot be read as xlsx. ', error) AS message",
        )
    )
    findings = with_passed_flag(
        name_offenders(findings.unionByName(unreadable), offenders)
    )
    findings = store.findings.replace_and_read(batch, findings, batch.is_narrow)
    verdicts = Batch.of(_with_verdicts(files, findings))
    store.verdicts.update(batch, verdicts.submissions)
    if policy.fail_on_errors and (
        n_failed := verdicts.where("verdict != 'passed'").submissions.count()
    ):
        raise ValidationError(
            f"{n_failed} submission(s) did not pass; the findings are in {store.findings.path}."
        )
    return CheckResult(verdicts, repaired)


def _repair(
    store: Store, bundle: Bundle, batch: Batch, policy: Policy
) -> tuple[Bundle, Bundle]:
    """Return the repaired bundle and a snapshot taken before missing parent tables are added."""
    snapshots = []

    def take_snapshot(current: Bundle) -> Bundle:
        snapshots.append(current)
        return current

    leading_rules = list(
        takewhile(lambda rule: not isinstance(rule, AddMissingParents), policy.rules)
    )
    rules = [*leading_rules, take_snapshot, *policy.rules[len(leading_rules) :]]
    if policy.log_repairs:
        repaired, log = repair_with_log(bundle, rules)
        store.repairs.replace(batch, log)
    else:
        repaired = repair(bundle, rules)
    return repaired, snapshots[0]


def _find_invalid_values(
    repaired: Bundle, without_parents: Bundle, policy: Policy
) -> DataFrame:
    reports = [offending_values(repaired, policy.ignore)]
    if policy.target_keys is not None:
        reports.append(offending_keys(without_parents, policy.target_keys))
    codes = {
        UNKNOWN_PUBLIC_KEY,
        *(check.code for check in policy.checks if isinstance(check, Check)),
    }
    return union_all(reports).where(is_in("code", sorted(codes)))


def _with_verdicts(files: DataFrame, findings: DataFrame) -> DataFrame:
    count_aggs = {
        f"n_{severity}s": f"count_if(severity = '{severity}')"
        for severity in (ERROR, WARNING, INFO)
    }
    metadata_aggs = {
        name: f"any_value({name}, true)"
        for name in files.columns
        if name != "submission_id"
    }
    severities = findings.where(f"code != '{UNREADABLE_FILE}'").select(
        "submission_id", "severity"
    )
    return define(
        _with_error(
            aggregate(
                union_allow_missing([files, severities]),
                ["submission_id"],
                **metadata_aggs,
                **count_aggs,
            )
        ),
        verdict="CASE WHEN error IS NOT NULL THEN 'unreadable' WHEN n_errors > 0 THEN 'failed' ELSE 'passed' END",
    )


def _with_error(files: DataFrame) -> DataFrame:
    return files if "error" in files.columns else define(files, error="string(NULL)")
