import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from orderlake.ml import metrics
from orderlake.sources.literals import create_local_dataframe
from tests.support import brute_force
from tests.support.frames import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_tasks")

TIED_SCORES = st.lists(
    st.tuples(st.integers(0, 1), st.integers(0, 12)), min_size=20, max_size=80
)


def create_scored_df(spark, rows):
    return create_local_dataframe(
        spark, [*rows, (1, None)], "label int, probability double"
    )


@given(rows=TIED_SCORES)
@example(rows=[(1, 3), (1, 4)])
def test_ranking_metrics_match_brute_force(spark, rows):
    labels, scores = zip(*rows)
    actual = metrics.compute_ranking_metrics(
        create_scored_df(spark, rows), alert_from=6
    ).first()
    assert (actual.row_count, actual.bad_rows) == (len(rows), sum(labels))
    assert actual.roc_auc == pytest.approx(brute_force.roc_auc(labels, scores))
    assert actual.average_precision == pytest.approx(
        brute_force.average_precision(labels, scores)
    )
    assert (actual.recall, actual.precision) == pytest.approx(
        brute_force.compute_recall_and_precision(labels, scores, 6)
    )


@given(rows=TIED_SCORES)
def test_best_threshold_is_lowest_that_maximizes_f1(spark, rows):
    assert metrics.find_best_thresholds(
        create_scored_df(spark, rows)
    ).first().threshold == brute_force.find_best_threshold(*zip(*rows))


def test_alert_metrics_include_thresholds_without_scores(spark):
    scores_df = create_local_dataframe(
        spark,
        [("a", 1, 0.9), ("a", 0, 0.5), ("a", 1, 0.1)],
        "name string, label int, risk double",
    )
    thresholds_df = create_local_dataframe(
        spark, [("a", 0.5), ("b", 0.5)], "name string, threshold double"
    )
    alerts_df = metrics.compute_alert_metrics(
        scores_df, thresholds_df, ["name"], "risk"
    )
    assert collect_sorted_rows(
        alerts_df, "name", "row_count", "true_positives", "f1"
    ) == [("a", 3, 1, 0.5), ("b", 0, 0, 0.0)]


def test_confusion_matrix_has_all_four_cells(spark):
    matrix_df = metrics.compute_confusion_matrices(
        create_scored_df(spark, [(0, 0.5), (0, 0.1), (0, 0.2), (0, 0.3)]),
        {"default": 0.5},
    )
    expected = [(0, 0, 3, 0.75), (0, 1, 1, 0.25), (1, 0, 0, 0.0), (1, 1, 0, 0.0)]
    assert (
        collect_sorted_rows(matrix_df, "actual", "predicted", "orders", "share")
        == expected
    )
