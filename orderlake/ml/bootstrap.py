"""Paired Poisson bootstrap of average precision, using weights instead of duplicating rows.

Each order gets a Poisson(1) weight per resample, which approximates sampling with replacement at the full sample
size. The weight is derived from a hash of the order and the resample, so it is identical across models, tasks and
retries. Rows are sorted once per model and split into blocks, and each block computes all resamples at once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, lit, percentile, when, xxhash64

from orderlake.ml.splits import SEED
from orderlake.operators.cumulative import with_position
from orderlake.sources.literals import create_local_dataframe

RESAMPLES = 300
BLOCK_ROWS = 4096
CI_QUANTILES = (0.025, 0.975)
POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(16)])


def bootstrap_ap_differences(
    scored_df: DataFrame,
    model_col: str,
    baseline: str,
    challengers: list[str],
    score: str = "probability",
    resamples: int = RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Return one row per challenger with its average precision minus the baseline's and a 95% confidence interval.

    ``scored_df`` has one row per order and model, with the model identified by ``model_col``. A difference is
    ``robust`` if its entire interval is above 0. All metrics are null if there are no positive labels; a resample
    with no positives has a difference of 0.
    """
    hashed_df = scored_df.select(
        col(model_col).alias("name"),
        col(score).cast("double").alias("score"),
        "label",
        xxhash64("order_id", lit(seed)).alias("draw"),
    )
    baseline_ap = F.max(when(col("name") == baseline, col("average_precision")))
    differences_df = _compute_resampled_ap(hashed_df, resamples).withColumn(
        "gap",
        col("average_precision") - baseline_ap.over(Window.partitionBy("resample")),
    )
    resampled_diff = expr("if(resample > 0, coalesce(gap, 0), NULL)")
    intervals_df = differences_df.groupBy(col("name").alias(model_col)).agg(
        expr("max(if(resample = 0, gap, NULL)) AS observed_gap"),
        avg(resampled_diff.cast("decimal(20,15)")).cast("double").alias("mean_gap"),
        *(
            percentile(resampled_diff, quantile).alias(bound)
            for bound, quantile in zip(("low", "high"), CI_QUANTILES)
        ),
    )
    challengers_df = create_local_dataframe(
        scored_df.sparkSession, zip(challengers), f"{model_col} string"
    )
    challengers_df = challengers_df.withColumn("resamples", lit(resamples))
    return challengers_df.join(
        intervals_df.where("observed_gap IS NOT NULL"), model_col, "left"
    ).selectExpr("*", "low > 0 AS robust")


def _compute_resampled_ap(rows: DataFrame, resamples: int) -> DataFrame:
    """Compute average precision per model and resample. Resample 0 is the original data."""
    ranked_df = with_position(rows, [desc("score"), "draw"], ["name"])
    blocks_df = ranked_df.selectExpr(
        *rows.columns, f"(position - 1) div {BLOCK_ROWS} AS block"
    )
    block_totals_df = blocks_df.groupBy("name", "block").applyInPandas(
        lambda block: _sum_block_weights(block, resamples),
        "name string, block bigint, resample int, bad bigint, rows bigint",
    )
    preceding_window = (
        Window.partitionBy("name", "resample")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = block_totals_df.withColumns(
        {
            f"{column}_before": F.sum(column).over(preceding_window)
            for column in ("bad", "rows")
        }
    ).fillna(0)
    terms_df = (
        blocks_df.groupBy("name", "block")
        .cogroup(offsets_df.groupBy("name", "block"))
        .applyInPandas(
            _compute_block_ap_terms,
            "name string, resample int, score double, bad double, hits bigint, flagged bigint",
        )
    )
    return (
        terms_df.groupBy("name", "resample", "score")
        .agg(
            expr(
                "sum(bad) * if(score IS NULL, 1, try_divide(max(hits), max(flagged))) AS area"
            ),
            F.max("hits").alias("hits"),
        )
        .groupBy("name", "resample")
        .agg(
            expr(
                "try_divide(double(sum(cast(area AS decimal(28,12)))), max(hits)) AS average_precision"
            )
        )
    )


def compute_resample_weights(row_hashes: np.ndarray, resamples: int) -> np.ndarray:
    """Derive a rows-by-resamples matrix of Poisson(1) weights from row hashes, with an extra first column of ones."""
    # The constants come from the SplitMix64 generator, seeded here once per row.
    bits = (
        row_hashes.astype(np.uint64)[:, None]
        + np.arange(resamples + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15
    )
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    weights = np.searchsorted(POISSON_CDF, (bits >> 11) * 2.0**-53)
    weights[:, 0] = 1
    return weights


def _sum_block_weights(block: pd.DataFrame, resamples: int) -> pd.DataFrame:
    """Sum the weights of a block's positive rows and of all its rows for each resample."""
    weights = compute_resample_weights(block["draw"].to_numpy(), resamples)
    totals = {
        "bad": weights[block["label"] == 1].sum(axis=0),
        "rows": weights.sum(axis=0),
    }
    keys = {key: block[key].iloc[0] for key in ("name", "block")}
    return pd.DataFrame({**keys, "resample": range(resamples + 1), **totals})


def _compute_block_ap_terms(block: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
    """Compute a block's contribution to each resample's sum of positive weight times precision.

    The block's highest and lowest scores may have ties in adjacent blocks, so their precision cannot be computed
    locally. They are emitted per score and merged downstream; all interior scores are aggregated into one row with
    a null score.
    """
    block, starts = block.sort_values("score", ascending=False), starts.sort_values(
        "resample"
    )
    weights = compute_resample_weights(block["draw"].to_numpy(), len(starts) - 1)
    scores = block["score"].to_numpy()
    threshold_indices = np.flatnonzero(np.append(scores[1:] != scores[:-1], True))
    cumulative_positives = (weights * block["label"].to_numpy()[:, None]).cumsum(
        axis=0
    )[threshold_indices]
    positives = np.diff(cumulative_positives, axis=0, prepend=0)
    true_positives = cumulative_positives + starts["bad_before"].to_numpy()
    predicted_positives = (
        weights.cumsum(axis=0)[threshold_indices] + starts["rows_before"].to_numpy()
    )

    interior_sum = (positives * true_positives / np.maximum(predicted_positives, 1))[
        1:-1
    ].sum(axis=0)
    boundary_terms = [
        (scores[threshold_indices[i]], positives[i], i)
        for i in {0, len(threshold_indices) - 1}
    ]
    return pd.concat(
        starts[["name", "resample"]].assign(
            score=score,
            bad=term.astype(float),
            hits=true_positives[i],
            flagged=predicted_positives[i],
        )
        for score, term, i in [*boundary_terms, (np.nan, interior_sum, -1)]
    )
