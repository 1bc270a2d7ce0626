"""Time-based train, validation and test splits.

Splits are SQL predicates, so several can be evaluated in a single table scan. Position-based splits require
the columns added by :func:`with_chronological_position` or :func:`with_approx_chronological_position`.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, xxhash64

from orderlake.operators.cumulative import with_position, with_approx_position
from orderlake.plans.periods import Periods
from orderlake.sources.literals import create_local_dataframe

SEED = 42
SAMPLE_SIZE = 8000
FOLDS = (1, 2, 3)
_LAST_FIT_POSITION = "4 * position_total div 5"


def _last_train_position(fold: int) -> str:
    return f"position_total - {len(FOLDS) + 1 - fold} * (position_total div {len(FOLDS) + 1})"


@dataclass(frozen=True)
class TimeSplit:
    """A temporal split that uses purchases before ``cutoff`` for training and the rest for testing."""

    cutoff: date = Periods.cutoff

    @property
    def train(self) -> str:
        return f"date_key < DATE '{self.cutoff}'"

    @property
    def test(self) -> str:
        return f"NOT {self.train}"

    @property
    def name(self) -> str:
        """SQL expression for a row's split name, ``train`` or ``test``."""
        return f"if({self.train}, 'train', 'test')"

    @property
    def fit(self) -> str:
        """SQL predicate for the earliest 80% of training rows. The rest are held out to tune alert thresholds."""
        return f"{self.train} AND position <= {_LAST_FIT_POSITION}"

    @property
    def validation(self) -> str:
        return f"{self.train} AND NOT ({self.fit})"

    def trains_fold(self, fold: int) -> str:
        """Return the SQL predicate for the rows before a fold's validation window.

        Validation windows have equal row counts, and the last one ends at the end of the training set.
        """
        return f"{self.train} AND position <= {_last_train_position(fold)}"

    def validates_fold(self, fold: int) -> str:
        return f"{self.trains_fold(fold + 1)} AND NOT ({self.trains_fold(fold)})"


# Split expressions for the default cutoff.
IS_TRAIN = TimeSplit().train
IS_TEST = TimeSplit().test
SPLIT = TimeSplit().name
IS_FIT = TimeSplit().fit
IS_VALIDATION = TimeSplit().validation
trains_fold = TimeSplit().trains_fold
validates_fold = TimeSplit().validates_fold


def with_chronological_position(
    labelled_df: DataFrame, split: TimeSplit = TimeSplit()
) -> DataFrame:
    """Add each row's ``split``, its ``position`` there in purchase order, and the split size, ``position_total``."""
    return with_position(
        labelled_df.withColumn("split", expr(split.name)),
        ["date_key", "order_id"],
        ["split"],
    )


def with_approx_chronological_position(
    labelled_df: DataFrame, split: TimeSplit = TimeSplit()
) -> DataFrame:
    """Approximate :func:`with_chronological_position` while keeping holdout and fold assignments identical.

    Only days that contain a holdout or fold boundary are sorted, so ``position`` is exact only on those days.
    """
    boundaries = [_LAST_FIT_POSITION, *map(_last_train_position, FOLDS)]
    split_df = labelled_df.withColumn("split", expr(split.name))
    return with_approx_position(split_df, "date_key", "order_id", boundaries, ["split"])


def summarize_splits(labelled_df: DataFrame) -> DataFrame:
    """Return each split's row count, bad-review rate and date range, plus balanced class weights for training."""
    stats_df = labelled_df.groupBy(expr(SPLIT).alias("split")).agg(
        count("*").alias("row_count"),
        F.sum("label").alias("bad_rows"),
        avg("label").alias("bad_rate"),
        F.min("date_key").alias("first_date"),
        F.max("date_key").alias("last_date"),
    )
    split_names_df = create_local_dataframe(
        labelled_df.sparkSession, [["train"], ["test"]], "split string"
    )
    return (
        split_names_df.join(stats_df, "split", "left")
        .fillna(0, ["row_count", "bad_rows"])
        .selectExpr(
            "*",
            "if(split = 'train', try_divide(row_count, 2 * (row_count - bad_rows)), NULL) AS weight_good",
            "if(split = 'train', try_divide(row_count, 2 * bad_rows), NULL) AS weight_bad",
        )
    )


def assign_holdout_roles(labelled_df: DataFrame) -> DataFrame:
    """Assign each training row its chronological position and a ``fit`` or ``validation`` role."""
    return with_chronological_position(
        labelled_df.filter(IS_TRAIN).select("order_id", "date_key", "label")
    ).selectExpr(
        "order_id",
        "date_key",
        "label",
        "position",
        f"if({IS_FIT}, 'fit', 'validation') AS role",
    )


def assign_fold_roles(labelled_df: DataFrame) -> DataFrame:
    """Return one row per fold and training row used in that fold, with a ``train`` or ``validation`` role."""
    role_exprs = ", ".join(
        f"{fold}, CASE WHEN {trains_fold(fold)} THEN 'train' WHEN {validates_fold(fold)} THEN 'validation' END"
        for fold in FOLDS
    )
    return (
        with_chronological_position(
            labelled_df.filter(IS_TRAIN).select("order_id", "date_key")
        )
        .filter(col("position_total") > len(FOLDS))
        .selectExpr(
            "order_id", "position", f"stack({len(FOLDS)}, {role_exprs}) AS (fold, role)"
        )
        .filter("role IS NOT NULL")
        .select("fold", "order_id", "position", "role")
    )


def sample_test_rows(
    labelled_df: DataFrame,
    size: int = SAMPLE_SIZE,
    seed: int = SEED,
    split: TimeSplit = TimeSplit(),
) -> DataFrame:
    """Sample test rows by a seeded hash of the order ID, so the result is independent of partitioning and row order."""
    return (
        labelled_df.filter(split.test)
        .orderBy(xxhash64("order_id", lit(seed)), "order_id")
        .limit(size)
    )
