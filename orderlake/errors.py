"""Exceptions raised by orderlake jobs."""

from __future__ import annotations

from collections.abc import Sequence


class OrderlakeError(RuntimeError):
    """Base class for data errors that abort a job."""


class SourceError(OrderlakeError):
    """An input is missing, incomplete or empty, or lacks required columns."""


class QualityGateError(OrderlakeError):
    """At least one quality check failed."""

    def __init__(self, failed_checks: Sequence[str]):
        super().__init__(f"Quality gate closed by: {', '.join(failed_checks)}")
        self.failed_checks = list(failed_checks)


class FeatureTableError(OrderlakeError):
    """A feature table violates its expected grain or leaks future data."""


class TrainingDataError(OrderlakeError):
    """The training data is insufficient to fit a classifier."""
