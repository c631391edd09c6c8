"""Repair, validate and import multi-table data submissions on Spark, driven by a schema catalog."""

from tablegate.bundle import Bundle
from tablegate.catalog import Catalog
from tablegate.functions.wire import ExchangeFormat
from tablegate.operators.checks import validate
from tablegate.operators.repair import repair
from tablegate.operators.wide import tables_as_cells, typed_table
from tablegate.plans.checking import Policy, ValidationError
from tablegate.plans.compaction import compact
from tablegate.plans.constraints import check_constraints
from tablegate.plans.explode import explode_submissions
from tablegate.plans.ledger import Registration
from tablegate.plans.promotion import promote_submissions
from tablegate.plans.removal import remove
from tablegate.plans.revisions import compare_revisions
from tablegate.runtime import build_session
from tablegate.sources.documents import (
    documents_from_folder,
    documents_from_parts,
    documents_from_table,
)
from tablegate.sources.files import deliver, read_uploads
from tablegate.sources.jdbc import Database
from tablegate.store import Batch, Store, Target

__all__ = [
    "Batch",
    "Bundle",
    "Catalog",
    "Database",
    "ExchangeFormat",
    "Policy",
    "Registration",
    "Store",
    "Target",
    "ValidationError",
    "build_session",
    "check_constraints",
    "compact",
    "compare_revisions",
    "deliver",
    "documents_from_folder",
    "documents_from_parts",
    "documents_from_table",
    "explode_submissions",
    "promote_submissions",
    "read_uploads",
    "remove",
    "repair",
    "tables_as_cells",
    "typed_table",
    "validate",
]
