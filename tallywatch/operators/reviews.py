"""Process reviewer verdicts on anomalies and select anomalies for review."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from tallywatch.functions.amounts import percent_of, total
from tallywatch.functions.text import normalize_text
from tallywatch.functions.times import truncate_to_day
from tallywatch.operators.detection import meets_threshold
from tallywatch.operators.ledger import POSTING_KEY
from tallywatch.operators.ordering import add_cumulative_sum, compute_running_aggregates
from tallywatch.schemas import NET_TOTAL


def labels(reviews: DataFrame) -> DataFrame:
    """Label each anomaly by its latest verdict: true if confirmed, false if dismissed. Drop all other anomalies."""
    verdict = normalize_text("verdict")
    label = when(verdict == "confirmed", True).when(verdict == "dismissed", False)
    latest_review = F.max(struct("reviewed_at", "review_id", label.alias("label")))
    return (
        reviews.groupBy("anomaly_id")
        .agg(latest_review["label"].alias("label"))
        .dropna()
    )


def compute_precision_by_threshold(
    history: DataFrame, reviews: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """For each threshold, count the labelled anomalies that meet it and compute precision and recall."""

    def build_metrics(threshold: float) -> Column:
        reviewed = count_if(meets_threshold(threshold))
        confirmed = count_if(meets_threshold(threshold) & col("label"))
        return struct(
            lit(threshold).alias("threshold"),
            reviewed.alias("reviewed"),
            confirmed.alias("confirmed"),
            percent_of(confirmed, reviewed).alias("precision_pct"),
            percent_of(confirmed, count_if("label")).alias("recall_pct"),
        )

    labelled = history.join(labels(reviews), "anomaly_id")
    return labelled.agg(array(*map(build_metrics, thresholds)).alias("rows")).select(
        inline("rows")
    )


def draw_monetary_unit_sample(anomalies: DataFrame, sample_size: int) -> DataFrame:
    """Draw a systematic sample with probability proportional to amount, one row per ``draw_no``.

    The cumulative amount is divided into ``sample_size`` equal intervals; each draw selects the
    anomaly at the midpoint of its interval. A large anomaly can be selected multiple times.
    """
    running_totals, grand_total = add_cumulative_sum(
        anomalies, POSTING_KEY, "amount", "reach"
    )
    total_amount = lit(grand_total).cast(NET_TOTAL)

    def count_draws_up_to(cumulative_amount: Column) -> Column:
        return call_function(
            "div",
            cumulative_amount * (2 * sample_size) + total_amount,
            total_amount * 2,
        ).cast("int")

    first_draw = count_draws_up_to(col("reach") - col("amount")) + 1
    last_draw = count_draws_up_to(col("reach"))
    draw_numbers = when(first_draw <= last_draw, sequence(first_draw, last_draw))
    return running_totals.select(
        explode(draw_numbers).alias("draw_no"), *anomalies.columns
    )


def build_review_backlog(
    history: DataFrame, reviews: DataFrame, today: date
) -> DataFrame:
    """Build each company's queue of cases whose latest review is missing or not final, numbered oldest first."""
    is_final = normalize_text("verdict").isin("confirmed", "dismissed").eqNullSafe(True)
    review_stats = reviews.groupBy("anomaly_id").agg(
        count("*").alias("reviews"),
        bool_or(is_final).alias("was_final"),
        F.max(struct("reviewed_at", "review_id", is_final.alias("is_final"))).alias(
            "latest"
        ),
    )
    status = (
        when(total("reviews") == 0, "unreviewed")
        .when(bool_or("was_final"), "reopened")
        .otherwise("in_review")
    )
    open_cases = (
        history.join(review_stats, "anomaly_id", "left")
        .groupBy("company", *POSTING_KEY)
        .agg(
            F.max("anomaly_id").alias("last_id"),
            F.min("detection_date").alias("first_detected"),
            total("reviews").alias("reviews"),
            status.alias("status"),
            F.max("latest")["is_final"].eqNullSafe(True).alias("settled"),
        )
        .where(~col("settled"))
        .withColumns(
            {
                "age_days": datediff(lit(today), truncate_to_day("first_detected")),
                "queue_no": lit(1),
            }
        )
    )
    order_by = [desc("age_days"), desc("amount"), "accountid", "dtmdate"]
    return compute_running_aggregates(
        open_cases, ["company"], order_by, {"queue_no": F.sum}
    ).select(
        "company",
        "queue_no",
        *POSTING_KEY,
        "last_id",
        "first_detected",
        "age_days",
        "reviews",
        "status",
    )
