"""Parquet tables that store imported submissions."""

from tablegate.store.batch import Batch
from tablegate.store.layout import Store
from tablegate.store.ledgers import Ledger
from tablegate.store.tables import SubmissionTable
from tablegate.store.target import Target

__all__ = ["Batch", "Ledger", "Store", "SubmissionTable", "Target"]
