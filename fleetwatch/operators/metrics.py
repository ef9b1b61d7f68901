"""Classifier quality: confusion counts and the ratios derived from them.

The counts are one global aggregation (partial per task, merged on one tiny
row); the two-by-two grid and the metric rows are generated from that row,
so nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.settings import NEGATIVE_LABEL, POSITIVE_LABEL


def confusion_counts(preds: DataFrame, actual: str, predicted: str, by: list[str] | None = None) -> DataFrame:
    """``tn, fp, fn, tp``, positive being ``Maintenance``: one row, or one for each group of ``by``."""
    a, p = F.col(actual), F.col(predicted)

    def n(act: str, pred: str) -> F.Column:
        return F.count_if((a == act) & (p == pred)).cast("long")

    grouped = preds.groupBy(*by) if by else preds
    return grouped.agg(
        n(NEGATIVE_LABEL, NEGATIVE_LABEL).alias("tn"),
        n(NEGATIVE_LABEL, POSITIVE_LABEL).alias("fp"),
        n(POSITIVE_LABEL, NEGATIVE_LABEL).alias("fn"),
        n(POSITIVE_LABEL, POSITIVE_LABEL).alias("tp"),
    )


def confusion_matrix(preds: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Exactly four rows ``actual, predicted, n`` over {NoMaintenance, Maintenance}², zeros included."""
    cells = F.array(
        F.struct(F.lit(NEGATIVE_LABEL).alias("actual"), F.lit(NEGATIVE_LABEL).alias("predicted"), F.col("tn").alias("n")),
        F.struct(F.lit(NEGATIVE_LABEL).alias("actual"), F.lit(POSITIVE_LABEL).alias("predicted"), F.col("fp").alias("n")),
        F.struct(F.lit(POSITIVE_LABEL).alias("actual"), F.lit(NEGATIVE_LABEL).alias("predicted"), F.col("fn").alias("n")),
        F.struct(F.lit(POSITIVE_LABEL).alias("actual"), F.lit(POSITIVE_LABEL).alias("predicted"), F.col("tp").alias("n")),
    )
    return confusion_counts(preds, actual, predicted).select(F.inline(cells))


def _metric_rows(counts: DataFrame, with_counts: bool, by: list[str] | None = None) -> DataFrame:
    tn, fp, fn, tp = (F.col(c).cast("double") for c in ("tn", "fp", "fn", "tp"))
    null_label = F.lit(None).cast("string")

    def row(metric: str, label, value: F.Column) -> F.Column:
        lab = null_label if label is None else F.lit(label)
        return F.struct(F.lit(metric).alias("metric"), lab.alias("label"), value.cast("double").alias("value"))

    rows = [
        row("accuracy", None, F.try_divide(tn + tp, tn + fp + fn + tp)),
        row("recall", NEGATIVE_LABEL, F.try_divide(tn, tn + fp)),
        row("recall", POSITIVE_LABEL, F.try_divide(tp, tp + fn)),
        row("precision", NEGATIVE_LABEL, F.try_divide(tn, tn + fn)),
        row("precision", POSITIVE_LABEL, F.try_divide(tp, tp + fp)),
    ]
    if with_counts:
        rows += [row(c, None, F.col(c)) for c in ("tn", "fp", "fn", "tp")]
    return counts.select(*(by or []), F.inline(F.array(*rows)))


def evaluation_metrics(preds: DataFrame, actual: str = "actual", predicted: str = "predicted",
                       with_counts: bool = False) -> DataFrame:
    """``metric, label, value``: accuracy (label null), recall and precision per class.

    Recall is correct over actual, precision correct over predicted; an
    undefined ratio (no row in its denominator) is null. ``with_counts``
    adds tn, fp, fn and tp, positive being ``Maintenance``.
    """
    return _metric_rows(confusion_counts(preds, actual, predicted), with_counts)


def metrics_by(preds: DataFrame, by: list[str], actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """The metric rows of :func:`evaluation_metrics` (with counts) for each group of ``by``.

    One aggregation computes the four counts of every group; groups are
    small rows, so the metric rows are generated from them directly.
    """
    return _metric_rows(confusion_counts(preds, actual, predicted, by), True, by)
