"""The probability, estimated at origination, that a loan will not break even within a year."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from lendcurve.models.features import (
    HORIZON,
    OPEN,
    TEST,
    TRAIN,
    build_origination_features,
    split_name,
    with_feature_vector,
)
from lendcurve.sources.scratch import checkpoint_rows

# L2 penalty as a number of loans: it shrinks rare dealers' coefficients and weakens as data grows.
_PRIOR_LOANS = 8.0


@dataclass(frozen=True)
class RiskScores:
    """Per-loan ``risk``, and the test ROC AUC if the test set contains both classes."""

    loans: DataFrame
    test_auc: float | None


def score_breakeven_risk(
    recovery: DataFrame, contracts: DataFrame, dealers: DataFrame, as_of: date
) -> RiskScores:
    """Fit a logistic regression on the training loans and score all loans.

    Payments are used only for the label. If the training set has a single class, every loan
    gets the observed miss rate (0 or 1); if it is empty, every loan gets 0.5.
    """
    split = split_name(as_of)
    missed = coalesce(col("months_to_breakeven") > HORIZON, lit(True))
    label = when(split != OPEN, missed).alias("missed")
    labelled = recovery.select("asset_id", "cohort", split.alias("split_name"), label)
    features = build_origination_features(contracts, dealers)
    loans = checkpoint_rows(
        with_feature_vector(
            labelled.join(features, "asset_id", "left"), features.columns[1:]
        )
    ).withColumn("label", col("missed").cast("double"))

    counts = {
        (s, m): n for s, m, n in loans.groupBy("split_name", "missed").count().collect()
    }
    n_missed = counts.get((TRAIN, True), 0)
    n_repaid = counts.get((TRAIN, False), 0)
    if n_missed and n_repaid:
        regression = LogisticRegression(
            regParam=_PRIOR_LOANS / (n_missed + n_repaid),
            standardization=False,
            tol=1e-4,
        )
        model = regression.fit(loans.filter(col("split_name") == TRAIN))
        scored = model.transform(loans).withColumn(
            "risk", vector_to_array(col("probability"))[1]
        )
    else:
        scored = loans.withColumn(
            "risk", lit(1.0 if n_missed else 0.0 if n_repaid else 0.5)
        )

    test_auc = None
    if (TEST, True) in counts and (TEST, False) in counts:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
        test_auc = evaluator.evaluate(scored.filter(col("split_name") == TEST))
    return RiskScores(scored.select(*labelled.columns, "risk"), test_auc)
