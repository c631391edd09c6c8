"""Transformations on DataFrames and bundles. None of them write to permanent storage."""
