"""Machine learning models trained on the stored reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.finance.losses import forecast_losses
from tickerloom.finance.ratios import ratio_with_positive_denominator
from tickerloom.finance.snapshots import get_latest_reports
from tickerloom.operators.learning import assign_clusters
from tickerloom.plans.inputs import read_table
from tickerloom.tables import FINANCIAL, REPORT_KEY

# Maps each peer clustering feature to its source ratio.
_PEER_FEATURES = {
    "gross_margin": "gross_profit_margin_ttm",
    "net_margin": "net_income_margin_ttm",
    "debt_to_assets": "debt_to_assets",
    "asset_turnover": "asset_turnover",
}


def peer_clusters(spark: SparkSession, data_dir: str, clusters: int = 4) -> DataFrame:
    """Cluster companies by margins, leverage and asset turnover, as an alternative to sectors.

    Features come from each company's latest report in which all four are non-null.
    """
    features = (
        ratio_with_positive_denominator(name).alias(feature)
        for feature, name in _PEER_FEATURES.items()
    )
    complete_reports = (
        read_table(spark, data_dir, FINANCIAL).select(*REPORT_KEY, *features).na.drop()
    )
    company_features = get_latest_reports(complete_reports).select(
        "company_id", *_PEER_FEATURES
    )
    return assign_clusters(
        company_features, list(_PEER_FEATURES), clusters, "cluster_no"
    )


def next_quarter_loss_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a loss one quarter ahead for each report in the latest year.

    The model is trained on earlier years only, so the ``is_loss`` label can be used for
    out-of-sample evaluation.
    """
    return forecast_losses(read_table(spark, data_dir, FINANCIAL))
