"""Summary metrics used to compare and log models."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from orderlake.ml.metrics import compute_ranking_metrics
from orderlake.ml.models import DEFAULT_THRESHOLD

SCORECARD_COLUMNS = "test_rows bigint, test_bad bigint, roc_auc double, pr_auc double, recall double, precision double"


class Scorecard(NamedTuple):
    """A model's test metrics. ``pr_auc`` is average precision; recall and precision use the default threshold."""

    test_rows: int = 0
    test_bad: int = 0
    roc_auc: float | None = None
    pr_auc: float | None = None
    recall: float = 0.0
    precision: float = 0.0


def compute_scorecards(
    predictions_df: DataFrame, name_column: str, model_names: Iterable[str]
) -> dict[str, Scorecard]:
    """Compute each named model's scorecard from its predicted probabilities on the test set."""
    scorecards = {
        row[name_column]: Scorecard(
            row.row_count,
            row.bad_rows,
            row.roc_auc,
            row.average_precision,
            row.recall,
            row.precision,
        )
        for row in compute_ranking_metrics(
            predictions_df, [name_column], alert_from=DEFAULT_THRESHOLD
        ).collect()
    }
    return {name: scorecards.get(name, Scorecard()) for name in model_names}
