"""Feature imputation, scaling, binning and encoding, fitted on training rows only."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, try_element_at

from orderlake.errors import TrainingDataError
from orderlake.ml.splits import TimeSplit
from orderlake.operators.cumulative import running_totals
from orderlake.operators.dedup import most_frequent
from orderlake.operators.joins import lookup
from orderlake.operators.quantiles import MEDIAN, interpolated_quantile_sql
from orderlake.operators.reshape import melt
from orderlake.plans.features import BASE_FEATURES, CATEGORICAL_FEATURES
from orderlake.session import run_concurrently
from orderlake.sources.warehouse import Warehouse

MIN_CATEGORY_ROWS = 50
MAX_BINS = 255
# Maximum number of category values inlined in the query plan. A larger vocabulary is joined as a lookup table.
MAX_INLINE_VALUES = 2000


@dataclass(frozen=True)
class NumericStats:
    """A numeric feature's imputation median, post-imputation mean and standard deviation, and upper bin edges."""

    median: float
    mean: float
    deviation: float
    edges: list[float]


@dataclass(frozen=True)
class CategoryEncoding:
    """A categorical feature's imputation mode and one-hot indices.

    Infrequent values map to ``shared_slot``. ``slots`` is None when the vocabulary is too large to inline.
    """

    mode: str | None
    width: int
    shared_slot: int | None
    slots: dict[str, int] | None


@dataclass(frozen=True)
class Preparation:
    """Preprocessing parameters fitted on one training set. All-null numeric features map to None in ``scales``."""

    rows: int
    bad_rows: int
    scales: dict[str, NumericStats | None]
    encodings: dict[str, CategoryEncoding]
    vocabulary: DataFrame | None = None

    def class_weights(self) -> tuple[float, float]:
        """Return balanced class weights for good and bad reviews, in that order."""
        if not 0 < self.bad_rows < self.rows:
            raise TrainingDataError(
                f"Training needs both good and bad reviews, but {self.bad_rows} of {self.rows} rows are bad."
            )
        return self.rows / (2 * (self.rows - self.bad_rows)), self.rows / (
            2 * self.bad_rows
        )

    def standardized(self, rows: DataFrame) -> DataFrame:
        """Impute each numeric feature and standardize it with the training mean and standard deviation."""
        exprs = {
            name: (
                f"({self.filled(name)} - {stats.mean!r}D) / {stats.deviation!r}D"
                if stats
                else "double(NULL)"
            )
            for name, stats in self.scales.items()
        }
        return rows.withColumns({name: F.expr(expr) for name, expr in exprs.items()})

    def filled(self, name: str) -> str:
        """Return SQL that imputes a numeric feature with its median, or a constant if it was all null in training."""
        stats = self.scales[name]
        return f"coalesce(double({name}), {stats.median!r}D)" if stats else "0D"

    def with_slots(self, rows: DataFrame) -> DataFrame:
        """Impute each categorical feature and add its index, ``<feature>_slot``, which is null for unseen values."""
        modes = {
            name: encoding.mode
            for name, encoding in self.encodings.items()
            if encoding.mode is not None
        }
        rows = rows.fillna(modes) if modes else rows
        if self.vocabulary is None:
            return rows.withColumns(
                {
                    f"{name}_slot": try_element_at(
                        from_json(lit(json.dumps(enc.slots)), "map<string,int>"), name
                    )
                    for name, enc in self.encodings.items()
                }
            )
        for name in self.encodings:
            slots_df = self.vocabulary.filter(col("feature") == name)
            rows = lookup(
                rows,
                slots_df.selectExpr(f"value AS {name}", f"slot AS {name}_slot"),
                name,
            )
        return rows

    def one_hot_positions(self, rows: DataFrame, *id_columns: str) -> DataFrame:
        """Return the one-hot index and vector width in long format, one row per input row and categorical feature."""
        stack_args = ", ".join(
            f"'{name}', {name}, {name}_slot, {enc.width}, ({name}_slot = {json.dumps(enc.shared_slot)}) IS TRUE"
            for name, enc in self.encodings.items()
        )
        stack_expr = f"stack({len(self.encodings)}, {stack_args}) AS (feature, value, slot, width, is_infrequent)"
        return self.with_slots(rows).selectExpr(*id_columns, stack_expr)

    def export(self, warehouse: Warehouse) -> dict:
        """Return a JSON-serializable dict and write the vocabulary table, if any, to ``warehouse``."""
        if self.vocabulary is not None:
            warehouse.replace("vocabulary", self.vocabulary)
        return {
            "rows": self.rows,
            "bad_rows": self.bad_rows,
            "scales": {
                name: stats and asdict(stats) for name, stats in self.scales.items()
            },
            "encodings": {
                name: asdict(encoding) for name, encoding in self.encodings.items()
            },
        }

    @classmethod
    def restore(cls, exported: dict, warehouse: Warehouse) -> Preparation:
        scales = {
            name: stats and NumericStats(**stats)
            for name, stats in exported["scales"].items()
        }
        encodings = {
            name: CategoryEncoding(**encoding)
            for name, encoding in exported["encodings"].items()
        }
        has_vocabulary_table = any(
            encoding.slots is None for encoding in encodings.values()
        )
        vocabulary = warehouse.read("vocabulary") if has_vocabulary_table else None
        return cls(
            exported["rows"], exported["bad_rows"], scales, encodings, vocabulary
        )


class LabelledDataset:
    """A materialized, labelled feature table with a cached preprocessor for each training cohort.

    A cohort is identified by its SQL predicate. Cohorts that are fitted together share table scans. ``split``
    separates training rows from test rows, and ``max_bins`` caps the bins per numeric feature for tree models.
    """

    def __init__(
        self,
        table: DataFrame,
        features: Sequence[str] = BASE_FEATURES,
        split: TimeSplit = TimeSplit(),
        max_bins: int = MAX_BINS,
    ):
        self.table = table
        self.split = split
        self.max_bins = max_bins
        self.spark = table.sparkSession
        self.features = tuple(features)
        self.numeric = [name for name in features if name not in CATEGORICAL_FEATURES]
        self.categorical = [name for name in features if name in CATEGORICAL_FEATURES]
        self._preparations: dict[str, Preparation] = {}

    def preparation(self, cohort: str) -> Preparation:
        self.prepare([cohort])
        return self._preparations[cohort]

    def prepare(self, cohorts: Iterable[str]) -> None:
        """Fit and cache a preprocessor for each cohort that does not have one yet."""
        unfitted = [
            cohort
            for cohort in dict.fromkeys(cohorts)
            if cohort not in self._preparations
        ]
        if not unfitted:
            return
        id_exprs = ", ".join(
            f"if({predicate}, {cohort_id}, NULL)"
            for cohort_id, predicate in enumerate(unfitted)
        )
        cohort_df = self.table.selectExpr(
            "*", f"explode(array({id_exprs})) AS cohort"
        ).filter("cohort IS NOT NULL")
        summaries, (encodings, vocabulary) = run_concurrently(
            self.spark,
            lambda task: task(),
            [
                lambda: _summarize_numeric_features(
                    cohort_df, [*self.numeric, "label"], self.max_bins
                ),
                lambda: (
                    _fit_encodings(cohort_df, self.categorical)
                    if self.categorical
                    else ({}, None)
                ),
            ],
        )
        empty_encoding = CategoryEncoding(
            None, 0, None, {} if vocabulary is None else None
        )
        for cohort_id, cohort in enumerate(unfitted):
            label_stats = summaries.get((cohort_id, "label"))
            n_rows, n_bad = (
                (label_stats.known, round(label_stats.known * label_stats.mean))
                if label_stats
                else (0, 0)
            )
            self._preparations[cohort] = Preparation(
                n_rows,
                n_bad,
                {
                    name: _compute_imputed_stats(
                        summaries.get((cohort_id, name)), n_rows
                    )
                    for name in self.numeric
                },
                {
                    name: encodings.get((cohort_id, name), empty_encoding)
                    for name in self.categorical
                },
                (
                    None
                    if vocabulary is None
                    else vocabulary.filter(col("cohort") == cohort_id)
                ),
            )


def _summarize_numeric_features(
    cohort_df: DataFrame, features: Sequence[str], bins: int
) -> dict[tuple[int, str], Row]:
    """Compute exact statistics of the non-null values for each cohort and feature.

    Binning weights each distinct value by the square root of its count. This compromise between equal-frequency
    binning and one bin per value preserves detail in sparse tails, such as late deliveries, where most of the
    signal is.
    """
    keys = ["cohort", "feature"]
    values_df = melt(cohort_df, ["cohort"], features, "feature", "_value").filter(
        "_value IS NOT NULL"
    )
    measures = {
        "_rank": "count",
        "extent": F.expr("ceil(sqrt(count))"),
        "amount": F.expr("count * _value"),
    }
    ranked_df = running_totals(
        values_df.groupBy(*keys, "_value").count(), ["_value"], measures, keys
    )
    is_bin_edge = f"{bins} * extent div extent_total > {bins} * (extent - ceil(sqrt(count))) div extent_total"
    summary_df = ranked_df.groupBy(*keys).agg(
        F.expr("sum(count) AS known"),
        F.expr("count(*) AS distinct_values"),
        F.expr(f"{interpolated_quantile_sql(MEDIAN)} AS median"),
        F.expr("max(amount_total / _rank_total) AS mean"),
        F.expr("sum(count * pow(_value - amount_total / _rank_total, 2)) AS squares"),
        F.expr(
            f"sort_array(collect_list(if(extent < extent_total AND {is_bin_edge}, _value, NULL))) AS edges"
        ),
    )
    return {
        (summary.cohort, summary.feature): summary for summary in summary_df.collect()
    }


def _compute_imputed_stats(summary: Row | None, rows: int) -> NumericStats | None:
    """Derive a feature's statistics after median imputation from the summary of its non-null values."""
    if summary is None:
        return None
    if summary.distinct_values == 1:
        return NumericStats(summary.median, summary.median, 1.0, [])
    null_rate = 1 - summary.known / rows
    shift = summary.median - summary.mean
    variance = summary.squares / rows + null_rate * (1 - null_rate) * shift**2
    return NumericStats(
        summary.median,
        summary.mean + null_rate * shift,
        math.sqrt(variance),
        summary.edges,
    )


def _fit_encodings(
    cohort_df: DataFrame, features: Sequence[str]
) -> tuple[dict[tuple[int, str], CategoryEncoding], DataFrame | None]:
    """Return the encodings by cohort and feature, plus the vocabulary table if it is too large to inline."""
    vocabulary = _build_vocabulary(cohort_df, features)
    entries = vocabulary.take(MAX_INLINE_VALUES + 1)
    is_inline = len(entries) <= MAX_INLINE_VALUES
    modes = (
        [entry for entry in entries if entry.is_mode]
        if is_inline
        else vocabulary.filter("is_mode").collect()
    )
    encodings = {
        (mode.cohort, mode.feature): CategoryEncoding(
            mode.value, mode.width, mode.shared_slot, {} if is_inline else None
        )
        for mode in modes
    }
    if not is_inline:
        return encodings, vocabulary
    for entry in entries:
        encodings[entry.cohort, entry.feature].slots[entry.value] = entry.slot
    return encodings, None


def _build_vocabulary(cohort_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assign a one-hot index to every value seen in training. Nulls count towards the mode used to impute them."""
    keys = ["cohort", "feature"]
    counts_df = (
        melt(cohort_df, ["cohort"], features, "feature", "value", "string")
        .groupBy(*keys, "value")
        .count()
    )
    modes_df = counts_df.groupBy(*keys).agg(
        most_frequent("value", "count").alias("mode"),
        F.expr("sum(if(value IS NULL, count, 0)) AS gaps"),
    )
    values_df = lookup(
        counts_df.filter("value IS NOT NULL"), modes_df, keys
    ).selectExpr(
        *keys,
        "value",
        "value = mode AS is_mode",
        f"count + if(value = mode, gaps, 0) >= {MIN_CATEGORY_ROWS} AS is_frequent",
    )
    measures = {
        "frequent": F.expr("int(is_frequent)"),
        "rare": F.expr("int(NOT is_frequent)"),
    }
    return running_totals(values_df, ["value"], measures, keys).selectExpr(
        *keys,
        "value",
        "is_mode",
        "int(if(is_frequent, frequent - 1, frequent_total)) AS slot",
        "int(if(rare_total > 0, frequent_total, NULL)) AS shared_slot",
        "int(frequent_total + int(rare_total > 0)) AS width",
    )
