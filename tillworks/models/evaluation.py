"""Evaluate predicted probabilities against actual outcomes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor

_PROBABILITY_BINS = 1_000


@dataclass(frozen=True)
class ClassificationMetrics:
    """Ranking and calibration metrics for a binary classifier. Undefined metrics are None."""

    rows: int
    area_under_roc: float | None
    mean_probability: float | None
    actual_share: float | None


def evaluate_probabilities(
    predictions: DataFrame, label_col: str, probability_col: str
) -> ClassificationMetrics:
    """Evaluate `probability_col` against a boolean `label_col` using a single-pass histogram."""
    bins = (
        predictions.groupBy(floor(col(probability_col) * _PROBABILITY_BINS))
        .agg(count_if(label_col), count_if(~col(label_col)), F.sum(probability_col))
        .collect()
    )
    positives = negatives = 0
    concordant_pairs = probability_sum = 0.0
    for _, bin_positives, bin_negatives, bin_probability_sum in sorted(bins):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
        probability_sum += bin_probability_sum
    row_count = positives + negatives
    return ClassificationMetrics(
        row_count,
        concordant_pairs / (positives * negatives) if positives and negatives else None,
        probability_sum / row_count if row_count else None,
        positives / row_count if row_count else None,
    )
