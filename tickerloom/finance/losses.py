"""Predict the probability that a company reports a loss in its next quarter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.finance.quarters import earlier, report_calendar_window
from tickerloom.finance.ratios import ratio_with_positive_denominator
from tickerloom.functions.columns import alias_columns
from tickerloom.operators.learning import predict_probability
from tickerloom.scratch import materialize
from tickerloom.tables import REPORT_KEY

FEATURES = (
    "last_margin",
    "last_operating_margin",
    "recent_margin",
    "usual_margin",
    "loss_share",
)

# Scale for the tanh transform of margins, so that a one-off gain or loss cannot dominate the fit.
_MARGIN_SCALE = 0.15


def _tanh_scale_ratio(ratio_name: str) -> Column:
    return F.tanh(ratio_with_positive_denominator(ratio_name) / _MARGIN_SCALE)


def build_loss_examples(financial_df: DataFrame) -> DataFrame:
    """Build the ``is_loss`` label and ``FEATURES`` for reports with a prior-quarter net margin.

    Features use only the company's earlier reports, to avoid data leakage.
    """
    report_window = report_calendar_window()
    prior_year_window = report_window.rangeBetween(-12, -1)
    history_window = report_window.rangeBetween(Window.unboundedPreceding, -1)
    last_margin = earlier("margin", 1, by_calendar=True)
    features = {
        "last_margin": last_margin,
        "last_operating_margin": F.coalesce(
            earlier("operating", 1, by_calendar=True), last_margin
        ),
        "recent_margin": F.avg("margin").over(prior_year_window),
        "usual_margin": F.avg("margin").over(history_window),
        "loss_share": F.avg(F.col("is_loss").cast("int")).over(history_window),
    }
    reports_df = financial_df.select(
        *REPORT_KEY,
        (F.col("net_income_q") < 0).alias("is_loss"),
        _tanh_scale_ratio("net_income_margin_q").alias("margin"),
        _tanh_scale_ratio("operating_margin_q").alias("operating"),
    )
    examples_df = reports_df.select(*REPORT_KEY, "is_loss", *alias_columns(features))
    return examples_df.na.drop(subset=["is_loss", "last_margin"])


def forecast_losses(financial_df: DataFrame) -> DataFrame:
    """Train on earlier years and predict ``loss_probability`` for the latest year's examples."""
    is_holdout = F.col("period_year") == financial_df.agg(F.max("period_year")).scalar()
    examples_df = materialize(
        build_loss_examples(financial_df).withColumn("held_out", is_holdout)
    )
    train_df = examples_df.filter(~F.col("held_out"))
    holdout_df = examples_df.filter("held_out")
    scored_df = predict_probability(
        train_df, holdout_df, FEATURES, "is_loss", "loss_probability"
    )
    return scored_df.select(*REPORT_KEY, "is_loss", "loss_probability")
