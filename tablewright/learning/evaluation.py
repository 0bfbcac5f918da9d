"""Classification metrics, all derived from row counts per pair of true and predicted classes."""

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tablewright.sources.scratch import checkpoint

# More distinct labels than this indicates that the wrong column was specified.
MAX_CLASSES = 1_000


@dataclass(frozen=True)
class Evaluation:
    """Row counts per ``(true class, predicted class)``, used for model selection and logging."""

    counts: Counter

    @classmethod
    def of(
        cls, df: DataFrame, label_col: str, prediction_col: str = "prediction"
    ) -> "Evaluation":
        """Compute the counts in one Spark job. Only one row per class pair is collected to the driver."""
        pair_counts = df.groupBy(label_col, prediction_col).count().collect()
        return cls(
            Counter({(actual, predicted): n for actual, predicted, n in pair_counts})
        )

    @property
    def n_rows(self) -> int:
        return self.counts.total()

    @property
    def n_correct(self) -> int:
        return sum(
            n for (actual, predicted), n in self.counts.items() if actual == predicted
        )

    @property
    def accuracy(self) -> float:
        """The fraction of correct predictions, or 0 if there are no rows."""
        return self.n_correct / max(self.n_rows, 1)

    @property
    def weighted_f1(self) -> float:
        """The support-weighted mean of the per-class F1 scores, or 0 if there are no rows."""
        support, predicted_counts = Counter(), Counter()
        for (actual, predicted), n in self.counts.items():
            support[actual] += n
            predicted_counts[predicted] += n
        f1 = {
            label: 2 * self.counts[label, label] / (n + predicted_counts[label])
            for label, n in support.items()
        }
        return math.fsum(support[label] * score for label, score in f1.items()) / max(
            self.n_rows, 1
        )

    def __str__(self) -> str:
        """Format the confusion matrix, including zero counts, with true classes as rows and predictions as columns."""
        classes = sorted(
            {label for pair in self.counts for label in pair},
            key=lambda label: (label is None, label),
        )
        rows = [["true/pred", *classes]]
        rows += [
            [actual, *(self.counts[actual, predicted] for predicted in classes)]
            for actual in classes
        ]
        return "\n".join(" ".join(f"{cell!s:>9}" for cell in row) for row in rows)


def validate_class_count(df: DataFrame, *columns: str) -> None:
    """Raise ``ValueError`` if the columns have more than ``MAX_CLASSES`` distinct values combined.

    The limit is needed because the metrics aggregate all classes into a single row.
    """
    if df.select(explode(array(*columns))).distinct().count() > MAX_CLASSES:
        raise ValueError(
            f"{' and '.join(columns)} have more than {MAX_CLASSES} distinct values."
        )


def confusion_matrix(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Return the count ``n`` for every ordered pair of classes found in either column, including zero counts."""
    pair_counts = checkpoint(
        _count_label_prediction_pairs(df, label_col, prediction_col)
    )
    classes = pair_counts.agg(
        array_union(collect_set("actual"), collect_set("predicted")).alias("classes")
    )
    zero_counts = classes.withColumn("actual", explode("classes")).select(
        "actual", explode("classes"), lit(0)
    )
    return (
        pair_counts.union(zero_counts)
        .groupBy(col("actual").alias(label_col), col("predicted").alias(prediction_col))
        .agg(F.sum("n").alias("n"))
    )


def class_scores(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Return per-class precision, recall and F1, along with overall accuracy and support-weighted F1.

    Metrics with a zero denominator are reported as 0.
    """
    is_actual = col("actual") == col("class_label")
    is_predicted = col("predicted") == col("class_label")
    count_conditions = {
        "support": is_actual,
        "n_predicted": is_predicted,
        "n_correct": is_actual & is_predicted,
    }
    support, n_predicted, n_correct = map(col, count_conditions)
    class_metrics = (
        _count_label_prediction_pairs(df, label_col, prediction_col)
        .withColumn(
            "class_label", explode(array_distinct(array("actual", "predicted")))
        )
        .groupBy("class_label")
        .agg(
            *(
                F.sum(when(condition, col("n")).otherwise(0)).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .withColumns(
            {
                "class_precision": _safe_divide(n_correct, n_predicted),
                "class_recall": _safe_divide(n_correct, support),
                "class_f1": _safe_divide(2 * n_correct, support + n_predicted),
            }
        )
    )
    overall_metrics = class_metrics.agg(
        collect_list(struct("*")).alias("classes"),
        _safe_divide(F.sum(n_correct), F.sum(support)).alias("accuracy"),
        _safe_divide(F.sum(col("class_f1") * support), F.sum(support)).alias(
            "weighted_f1"
        ),
    )
    return overall_metrics.select(inline("classes"), "accuracy", "weighted_f1")


def _count_label_prediction_pairs(
    df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    return df.groupBy(
        col(label_col).alias("actual"), col(prediction_col).alias("predicted")
    ).agg(count("*").alias("n"))


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
