"""Company segmentation by award volume, value, number of buyers and minor-contract share."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from lotledger import columns as C
from lotledger.functions.aggregates import row_count
from lotledger.models.features import FEATURES
from lotledger.schema import MINOR_CONTRACTS
from lotledger.scratch import materialize


def build_company_features(lots: DataFrame) -> DataFrame:
    """Aggregate paid lots per company: count, mean amount, distinct buyers and minor-lot share."""
    is_minor = F.col(C.PUBLICATION_TYPE) == MINOR_CONTRACTS
    return (
        lots.filter(isnotnull(C.TAX_ID) & (F.col(C.TOTAL) > 0))
        .groupBy(C.TAX_ID)
        .agg(
            row_count("lots"),
            (F.sum(C.TOTAL).cast("double") / count("*")).alias("mean_amount"),
            count_distinct(C.AUTHORITY).alias("authorities"),
            (count_if(is_minor) / count("*")).alias("minor_share"),
        )
    )


def cluster_companies(lots: DataFrame, seed: int, num_segments: int = 6) -> DataFrame:
    """Return each company's features and its ``segment``, from k-means on standardised features."""
    companies = materialize(build_company_features(lots))
    if companies.isEmpty():
        return companies.withColumn("segment", lit(0))
    feature_cols = [
        log("lots"),
        log("mean_amount"),
        log1p("authorities"),
        F.col("minor_share"),
    ]
    feature_vector = array_to_vector(
        array(*_standardise_features(companies, feature_cols))
    )
    assembled = companies.withColumn(FEATURES, feature_vector)
    model = KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment").fit(
        assembled
    )
    return model.transform(assembled).drop(FEATURES)


def _standardise_features(df: DataFrame, feature_cols: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance. Constant features become 0."""
    stats = df.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in feature_cols
        )
    ).first()
    return [
        (col - mean) / stddev if has_variance else lit(0.0)
        for col, (mean, stddev, has_variance) in zip(feature_cols, stats, strict=True)
    ]
