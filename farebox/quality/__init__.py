"""Data-quality checks and suites.

A row check returns the offending rows as a DataFrame and passes when there
are none. A suite counts each check's failures, reports them all, and stops
the run only after reporting when a check of severity 'error' fails.
"""

from farebox.quality.checks import (
    accepted_values_failures,
    missing_columns,
    not_null_failures,
    not_strictly_positive,
    relationship_failures,
    unique_failures,
)
from farebox.quality.suite import QualityError, QualityTest, enforce, run_suite

__all__ = [
    "QualityError",
    "QualityTest",
    "accepted_values_failures",
    "enforce",
    "missing_columns",
    "not_null_failures",
    "not_strictly_positive",
    "relationship_failures",
    "run_suite",
    "unique_failures",
]
