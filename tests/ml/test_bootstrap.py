import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from orderlake.ml import bootstrap
from orderlake.ml.splits import SEED
from orderlake.operators.reshape import melt
from tests.support.brute_force import average_precision
from tests.support.frames import collect_single_row

BASELINE = "delivery_delay_days"
CHALLENGER = "risk"


@pytest.fixture
def orders(spark, planted):
    return spark.createDataFrame(planted.head(300))


def interval(orders_df, **options):
    scores_df = melt(
        orders_df, ["order_id", "label"], [BASELINE, CHALLENGER], "name", "probability"
    )
    return collect_single_row(
        bootstrap.bootstrap_ap_differences(
            scores_df, "name", BASELINE, [CHALLENGER], **options
        )
    )


def compute_average_precision_delta(orders_pdf):
    return average_precision(
        orders_pdf.label, orders_pdf[CHALLENGER]
    ) - average_precision(orders_pdf.label, orders_pdf[BASELINE])


@pytest.mark.usefixtures("many_tasks")
def test_resample_weights_match_replicated_rows_when_ties_span_blocks(
    orders, monkeypatch
):
    monkeypatch.setattr(bootstrap, "BLOCK_ROWS", 32)
    orders_pdf = orders.withColumn("draw", xxhash64("order_id", lit(SEED))).toPandas()
    weights = bootstrap.compute_resample_weights(orders_pdf.draw.to_numpy(), 40)
    observed_delta, *resampled_deltas = (
        compute_average_precision_delta(orders_pdf.loc[orders_pdf.index.repeat(counts)])
        for counts in weights.T
    )

    actual = interval(orders, resamples=40)
    assert (actual["observed_gap"], actual["mean_gap"]) == pytest.approx(
        (observed_delta, np.mean(resampled_deltas))
    )
    assert [actual["low"], actual["high"]] == pytest.approx(
        np.percentile(resampled_deltas, [2.5, 97.5])
    )


def test_confidence_interval_matches_standard_bootstrap_regardless_of_partitioning(
    orders,
):
    orders_pdf = orders.toPandas()
    rng = np.random.default_rng(0)
    deltas = np.array(
        [
            compute_average_precision_delta(
                orders_pdf.sample(frac=1, replace=True, random_state=rng)
            )
            for _ in range(1500)
        ]
    )

    actual = interval(orders)
    assert actual["mean_gap"] == pytest.approx(deltas.mean(), abs=0.3 * deltas.std())
    assert [actual["low"], actual["high"]] == pytest.approx(
        np.percentile(deltas, [2.5, 97.5]), abs=0.8 * deltas.std()
    )
    assert actual["robust"]
    assert interval(orders.repartition(3)) == actual


def test_statistics_are_null_without_positive_labels(orders):
    actual = interval(orders.where("label = 0"))
    assert {name for name, value in actual.items() if value is not None} == {
        "name",
        "resamples",
    }
