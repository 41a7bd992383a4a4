"""Predict a lot's contract type, award amount and single-bid risk from its tender.

Each model is trained on lots dated before a cutoff and applied to later ones, so predictions can be
evaluated against actual outcomes. Lots with identical features are first aggregated into one
weighted example, so the cost of a solver iteration does not grow with the number of lots.
"""

import logging
import math
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    avg,
    coalesce,
    col,
    exp,
    explode,
    first,
    lit,
    struct,
    when,
)

from lotledger import columns as C
from lotledger.functions.aggregates import row_count
from lotledger.functions.numbers import or_zero
from lotledger.models import features
from lotledger.models.features import TERMS
from lotledger.operators.joins import null_safe_join
from lotledger.schema import UNKNOWN_TYPE
from lotledger.scratch import materialize

log = logging.getLogger(__name__)

TYPE_CLASSES = ("Suministros", "Servicios", "Obras")
_SMOOTHING = 1.0
_HASH_BUCKETS_PER_VALUE = 32

# Feature crosses: each combination of values in these columns gets its own coefficient.
_AWARD_TERMS = (
    ("has_budget",),
    ("has_budget", C.PROCEDURE),
    ("has_budget", C.PUBLICATION_TYPE),
    ("has_budget", C.CONTRACT_TYPE),
    ("has_budget", C.PROCEDURE, C.CONTRACT_TYPE),
    ("budget_band", C.PUBLICATION_TYPE),
)
_RISK_FEATURE_COLUMNS = (
    C.ROOT_AUTHORITY,
    C.AUTHORITY,
    C.PROCEDURE,
    C.PUBLICATION_TYPE,
    C.CONTRACT_TYPE,
)


def predict_contract_type(lots: DataFrame, cutoff: date) -> DataFrame:
    """Predict the type of lots from ``cutoff`` onwards and of all lots whose type is unknown.

    The naive Bayes model is a table with one row per word in the training titles, applied with a
    join. Titles with only out-of-vocabulary words fall back to the majority class.
    """
    is_labelled = col(C.CONTRACT_TYPE).isin(*TYPE_CLASSES)
    before_cutoff = col(C.DATE) < cutoff
    to_predict = lots.filter(
        (is_labelled & ~before_cutoff) | (col(C.CONTRACT_TYPE) == UNKNOWN_TYPE)
    )
    examples = _build_weighted_examples(
        lots.filter(is_labelled & before_cutoff), C.TITLE, C.CONTRACT_TYPE
    )
    class_counts = examples.agg(*_sum_weights_by_type(col("weight"))).first()

    title_words = (
        to_predict.select(C.TITLE)
        .distinct()
        .withColumn("word", explode(features.tokenize_title()))
    )
    scores = [
        struct(
            (F.sum(name) + math.log(class_counts[name])).alias("score"),
            lit(name).alias("type"),
        )
        for name in TYPE_CLASSES
        if class_counts[name]
    ]
    majority_class = lit(max(TYPE_CLASSES, key=lambda name: class_counts[name]))
    best_class = array_max(array(*scores))["type"] if scores else first(majority_class)
    known_words = null_safe_join(
        title_words.hint("merge"), _fit_word_log_likelihoods(examples), ["word"]
    )
    predictions = known_words.groupBy(C.TITLE).agg(best_class.alias("best"))
    return null_safe_join(to_predict, predictions, [C.TITLE], "left").select(
        *C.LOT_KEY,
        C.CONTRACT_TYPE,
        coalesce("best", majority_class).alias("predicted_type")
    )


def predict_award_amount(lots: DataFrame, cutoff: date) -> DataFrame:
    """Predict award amounts from ``cutoff`` onwards using ridge regression in log space.

    The target is the award-to-budget ratio if the lot has a budget, and the award otherwise.
    """
    baseline = or_zero(features.log_budget())
    budget_features = {
        "has_budget": features.log_budget().isNotNull().cast("string"),
        "budget_band": features.budget_bucket(),
    }
    awarded = lots.filter(col(C.AWARD) > 0).withColumns(budget_features)
    awarded = awarded.withColumn(TERMS, features.category_terms(_AWARD_TERMS))
    label = avg(F.log(C.AWARD) - baseline).alias("label")
    train = awarded.filter(col(C.DATE) < cutoff)
    holdout = awarded.filter(col(C.DATE) >= cutoff)
    examples = materialize(train.groupBy(TERMS).agg(label, row_count("weight")))
    if examples.isEmpty():
        holdout = holdout.withColumn("prediction", lit(0.0))
    else:
        ridge = LinearRegression(
            weightCol="weight", regParam=1e-4, standardization=False
        )
        holdout = (
            Pipeline(stages=[features.build_term_vectorizer(), ridge])
            .fit(examples)
            .transform(holdout)
        )
    predicted_award = exp(baseline + col("prediction"))
    return holdout.select(*C.LOT_KEY, C.AWARD, predicted_award.alias("predicted_award"))


def single_bid_risk(
    lots: DataFrame, cutoff: date, slots: int | None = None, max_iterations: int = 300
) -> DataFrame:
    """Predict the single-bid probability of lots from ``cutoff`` onwards by logistic regression.

    Authorities and the other features are hashed into ``slots`` buckets, by default 32 per distinct
    value. Only occupied buckets get a coefficient, because each iteration sends the driver one
    value per coefficient. Logs a warning if the solver has not converged after ``max_iterations``.
    """
    labelled = lots.filter(col(C.BIDS) >= 1).withColumn("single_bid", col(C.BIDS) == 1)
    label = col("single_bid").cast("double").alias("label")
    examples = _build_weighted_examples(
        labelled.filter(col(C.DATE) < cutoff), *_RISK_FEATURE_COLUMNS, label
    )
    holdout = labelled.filter(col(C.DATE) >= cutoff)
    terms = features.category_terms([name] for name in _RISK_FEATURE_COLUMNS)
    cardinality = sum(
        examples.agg(*map(approx_count_distinct, _RISK_FEATURE_COLUMNS)).first()
    )
    slots = slots or _HASH_BUCKETS_PER_VALUE * (
        cardinality + len(_RISK_FEATURE_COLUMNS)
    )
    if examples.isEmpty():
        risk = lit(0.5)
    else:
        classifier = LogisticRegression(
            weightCol="weight", family="binomial", standardization=False
        )
        classifier.setParams(regParam=1e-4, tol=1e-4, maxIter=max_iterations)
        hashed = features.with_hashed_terms(examples, terms, slots)
        model = Pipeline(stages=[features.build_term_vectorizer(), classifier]).fit(
            hashed
        )
        if model.stages[-1].summary.totalIterations >= max_iterations:
            log.warning(
                "the risk model has not converged after %d iterations", max_iterations
            )
        holdout = model.transform(features.with_hashed_terms(holdout, terms, slots))
        risk = vector_to_array(col("probability"))[1]
    return holdout.select(*C.LOT_KEY, "single_bid", risk.alias("risk"))


def _fit_word_log_likelihoods(examples: DataFrame) -> DataFrame:
    """Return each ``word`` with its log-likelihood per type, as decimals so that sums are exact."""
    # Log-scale the weights so that a boilerplate title on, say, a third of all lots can't dominate.
    words = examples.withColumn("word", explode(features.tokenize_title()))
    counts = materialize(
        words.groupBy("word").agg(*_sum_weights_by_type(1 + F.log("weight")))
    )
    totals = counts.agg(
        *(F.sum(col(name) + _SMOOTHING) for name in TYPE_CLASSES)
    ).first()
    log_likelihoods = (
        F.log((col(name) + _SMOOTHING) / (total or 1))
        .cast("decimal(12, 8)")
        .alias(name)
        for name, total in zip(TYPE_CLASSES, totals, strict=True)
    )
    return counts.select("word", *log_likelihoods)


def _sum_weights_by_type(weight: Column) -> list[Column]:
    return [
        coalesce(F.sum(when(col(C.CONTRACT_TYPE) == name, weight)), lit(0)).alias(name)
        for name in TYPE_CLASSES
    ]


def _build_weighted_examples(lots: DataFrame, *columns: Column | str) -> DataFrame:
    return materialize(lots.groupBy(*columns).agg(row_count("weight")))
