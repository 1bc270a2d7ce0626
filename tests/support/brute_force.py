"""Brute-force reference implementations of the evaluation metrics for risk scores."""

import numpy as np


def roc_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    pos_scores = scores[labels == 1, None]
    neg_scores = scores[labels == 0]
    return (
        np.mean((pos_scores > neg_scores) + 0.5 * (pos_scores == neg_scores))
        if len(pos_scores) and len(neg_scores)
        else None
    )


def average_precision(labels, scores):
    """Return the mean precision, using each positive row's score as an inclusive threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores, float)
    precisions = [labels[scores >= score].mean() for score in scores[labels == 1]]
    return np.mean(precisions) if precisions else None


def compute_recall_and_precision(labels, scores, threshold):
    labels = np.asarray(labels)
    predictions = np.asarray(scores) >= threshold
    true_positives = labels[predictions].sum()
    return true_positives / max(labels.sum(), 1), true_positives / max(
        predictions.sum(), 1
    )


def find_best_threshold(labels, scores):
    def compute_f1(threshold):
        recall, precision = compute_recall_and_precision(labels, scores, threshold)
        return 2 * precision * recall / (precision + recall + 1e-9)

    return max(np.unique(scores), key=compute_f1)


def assert_ranking_quality(scored_pdf, test_pdf):
    """Assert test-set ROC AUC is near or above the delay-only baseline and average precision is at least twice chance."""
    baseline_pdf = test_pdf.dropna(subset="delivery_delay_days")
    assert sorted(scored_pdf.order_id) == sorted(test_pdf.order_id)
    assert scored_pdf.probability.between(0, 1).all()
    assert (
        roc_auc(scored_pdf.label, scored_pdf.probability)
        >= roc_auc(baseline_pdf.label, baseline_pdf.delivery_delay_days) - 0.06
    )
    assert (
        average_precision(scored_pdf.label, scored_pdf.probability)
        >= 2 * test_pdf.label.mean()
    )
