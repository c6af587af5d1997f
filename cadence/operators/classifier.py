"""A one-feature threshold classifier of engaged customers.

The feature is a customer's distinct session count in the analysis window and
the label is whether that count reaches the engagement cut-off, so a threshold
model can reproduce the label exactly: the classifier rediscovers the cut-off.
:func:`forward_labels` gives the predictive variant, labelling by the next month.

Model selection never loops over candidates on the Spark driver.  Training rows are
reduced to a histogram of (count, label); exact quantiles and every candidate's
confusion cells come from running sums over that histogram, whose size is the
number of distinct session counts, independent of the number of customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.config import DEFAULT_THRESHOLD, ENGAGED_MIN_SESSIONS, FORWARD_MIN_SESSIONS, SPLIT_SEED, TRAIN_PERCENT
from cadence.functions.metrics import classification_metrics

QUANTILE_PROBS = [i / 20 for i in range(1, 20)]
CELL_COLUMNS = ("TP", "FP", "TN", "FN")
METRIC_COLUMNS = ("precision", "recall", "f1", "accuracy")


def engagement_labels(per_customer: DataFrame, min_sessions: int = ENGAGED_MIN_SESSIONS) -> DataFrame:
    """Label 1 when a customer's window session count reaches ``min_sessions``."""
    return per_customer.select(
        "customer_id",
        "sessions_in_window",
        (F.col("sessions_in_window") >= min_sessions).cast("int").alias("label"),
    )


def split_bucket(customer_id: Column, seed: int = SPLIT_SEED) -> Column:
    """0..99 from the first 8 hex digits of md5('<seed>:<id>'); the same on every run."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), customer_id.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(100))


def train_test_split(
    labelled: DataFrame, train_percent: int = TRAIN_PERCENT, seed: int = SPLIT_SEED, method: str = "hash"
) -> DataFrame:
    """Add ``split`` ('train' or 'test').

    ``method="hash"`` (the default) decides by an MD5 hash of the customer key, so
    the split depends only on the key; null ids train.  ``method="random"`` draws a
    seeded uniform number per row instead, as a random split does; its assignment
    can change when the input is partitioned differently.
    """
    if method == "hash":
        bucket = split_bucket(F.col("customer_id"), seed)
        train = F.col("customer_id").isNull() | (bucket < train_percent)
    elif method == "random":
        train = F.rand(seed) * 100 < train_percent
    else:
        raise ValueError(f"method must be 'hash' or 'random', not {method!r}")
    return labelled.withColumn("split", F.when(train, F.lit("train")).otherwise(F.lit("test")))


def training_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "train")


def test_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "test")


def candidate_thresholds(train: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate 5%..95% quantiles of the training counts, within 1% of n in rank.

    Spark's quantile sketch can exceed its nominal error of 1/accuracy by a fraction
    of a rank on small inputs, so the 1% bound is met with a sketch of 0.1%
    relative error; its size still does not grow with the number of rows.
    """
    quantiles = F.percentile_approx(F.col("sessions_in_window"), QUANTILE_PROBS, accuracy)
    return (
        train.agg(quantiles.alias("q"))
        .select(F.explode_outer("q").alias("threshold"))
        .where(F.col("threshold").isNotNull())
        .select(F.col("threshold").cast("double").alias("threshold"))
        .distinct()
    )


def count_histogram(rows: DataFrame) -> DataFrame:
    """Customers per (sessions_in_window) value, split by label."""
    return rows.groupBy("sessions_in_window").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"),
    )


def _with_running_counts(histogram: DataFrame) -> DataFrame:
    """Cumulative counts up to each value and positives/negatives at or above it.

    Runs over the histogram of distinct counts only, a table whose size does not
    grow with the number of customers.
    """
    upto = Window.orderBy("sessions_in_window").rowsBetween(Window.unboundedPreceding, 0)
    from_here = Window.orderBy("sessions_in_window").rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return histogram.select(
        "sessions_in_window",
        (F.col("pos") + F.col("neg")).alias("count_here"),
        F.sum(F.col("pos") + F.col("neg")).over(upto).alias("cum"),
        F.sum("pos").over(from_here).alias("pos_at_or_above"),
        F.sum("neg").over(from_here).alias("neg_at_or_above"),
        F.sum("pos").over(everything).alias("positives"),
        F.sum("neg").over(everything).alias("negatives"),
    )


def candidate_thresholds_exact(train: DataFrame) -> DataFrame:
    """Exact candidates: for i = 1..19 the smallest v with 20 * #(values <= v) >= i * n."""
    running = _with_running_counts(count_histogram(train))
    n = F.col("positives") + F.col("negatives")
    prev = F.col("cum") - F.col("count_here")
    # Candidate indices covered by v are floor(20*prev/n)+1 .. floor(20*cum/n), capped at 19.
    low = F.call_function("div", F.lit(20) * prev, n) + 1
    high = F.least(F.call_function("div", F.lit(20) * F.col("cum"), n), F.lit(19))
    return running.where(low <= high).select(
        F.col("sessions_in_window").cast("double").alias("threshold")
    )


def threshold_sweep(train: DataFrame, candidates: DataFrame) -> DataFrame:
    """Confusion cells and metrics of every candidate over the training rows.

    Candidates are observed count values, so each is matched to its histogram row by
    an equi-join; the cells are the running sums at that value.
    """
    running = _with_running_counts(count_histogram(train)).withColumn(
        "threshold", F.col("sessions_in_window").cast("double")
    )
    cells = candidates.join(running, "threshold").select(
        "threshold",
        F.col("pos_at_or_above").alias("TP"),
        F.col("neg_at_or_above").alias("FP"),
        (F.col("negatives") - F.col("neg_at_or_above")).alias("TN"),
        (F.col("positives") - F.col("pos_at_or_above")).alias("FN"),
    )
    return with_metrics(cells)


def with_metrics(cells: DataFrame) -> DataFrame:
    """Append precision, recall, F1 and accuracy to confusion cells."""
    tp, fp, tn, fn = (F.col(c) for c in CELL_COLUMNS)
    return cells.select("*", *classification_metrics(tp, fp, tn, fn))


def best_threshold(sweep: DataFrame, default: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The candidate with the highest F1, the lowest threshold among ties.

    With no candidates the default threshold is returned with F1 0.0.
    """
    best = F.min_by(F.struct("threshold", "f1"), F.struct(-F.col("f1"), F.col("threshold")))
    return sweep.agg(best.alias("best")).select(
        F.coalesce(F.col("best.threshold"), F.lit(float(default))).alias("threshold"),
        F.coalesce(F.col("best.f1"), F.lit(0.0)).alias("f1"),
    )


def predict(rows: DataFrame, threshold: Column) -> DataFrame:
    """prediction = 1 when the session count reaches ``threshold``."""
    return rows.withColumn("prediction", (F.col("sessions_in_window") >= threshold).cast("int"))


def confusion_cells(predicted: DataFrame) -> DataFrame:
    """TP, FP, TN, FN of label/prediction pairs; empty cells are 0, never null."""
    label, pred = F.col("label"), F.col("prediction")
    return predicted.agg(
        F.count_if((label == 1) & (pred == 1)).alias("TP"),
        F.count_if((label == 0) & (pred == 1)).alias("FP"),
        F.count_if((label == 0) & (pred == 0)).alias("TN"),
        F.count_if((label == 1) & (pred == 0)).alias("FN"),
    )


def confusion_matrix(labelled: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Confusion cells of a fixed threshold over labelled rows."""
    return confusion_cells(predict(labelled, F.lit(float(threshold))))


def holdout_metrics(test: DataFrame, model: DataFrame) -> DataFrame:
    """Cells and metrics of the fitted threshold over the test rows."""
    threshold = model.select("threshold").scalar()
    cells = confusion_cells(predict(test, threshold))
    return with_metrics(cells.select(threshold.alias("threshold"), *CELL_COLUMNS))


def scored_customers(test: DataFrame, model: DataFrame) -> DataFrame:
    """Test rows with the prediction and the count relative to the test maximum.

    ``probability_like`` is a ratio in [0, 1], not a probability; a zero or null
    maximum divides by 1.
    """
    threshold = model.select("threshold").scalar()
    top = test.agg(F.max("sessions_in_window")).scalar()
    divisor = F.when(top.isNull() | (top == 0), F.lit(1)).otherwise(top).cast("double")
    return predict(test, threshold).select(
        "customer_id",
        "sessions_in_window",
        "label",
        "prediction",
        (F.col("sessions_in_window") / divisor).alias("probability_like"),
    )


def forward_labels(counts: DataFrame, label_min_sessions: int = FORWARD_MIN_SESSIONS) -> DataFrame:
    """Window counts paired with next-period counts; label 1 when those reach the cut-off."""
    return counts.select(
        "customer_id",
        "sessions_in_window",
        F.col("next_sessions").alias("future_sessions"),
        (F.col("next_sessions") >= label_min_sessions).cast("int").alias("label"),
    )
