"""Queries that train a model on the fact table and return its predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotledger.models import anomalies, categories, forecast, segments, tenders
from lotledger.queries.common import SEED, published, read_lots

# Train/test split date: models are trained on lots before this date and score the later ones.
CUTOFF = date(2025, 1, 1)


def predict_contract_type(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the contract type from the title for post-cutoff lots and lots of unknown type."""
    return tenders.predict_contract_type(read_lots(spark, data_dir), cutoff)


def predict_award_amount(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the predicted and actual award amount for each post-cutoff lot."""
    return published(tenders.predict_award_amount(read_lots(spark, data_dir), cutoff))


def single_bid_risk(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the single-bid probability and actual outcome for each post-cutoff lot."""
    return tenders.single_bid_risk(read_lots(spark, data_dir), cutoff)


def company_segments(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Cluster companies into six segments by the volume, breadth and profile of their awards."""
    return segments.cluster_companies(read_lots(spark, data_dir), seed)


def forecast_monthly_awards(
    spark: SparkSession, data_dir: str, year: int = CUTOFF.year
) -> DataFrame:
    """Forecast a year's monthly lot counts per publication type from the previous four years."""
    return forecast.forecast_monthly_awards(read_lots(spark, data_dir), year)


def spend_categories_from_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive spend categories from contract titles and return the spend for each."""
    return published(categories.spend_categories(read_lots(spark, data_dir)))


def unusual_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot with its anomaly score and the main contributing factor."""
    return published(anomalies.score_award_anomalies(read_lots(spark, data_dir)))
