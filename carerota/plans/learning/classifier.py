"""Train, save and apply a logistic regression model on low-cardinality features."""

import logging
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carerota.sources.scratch import materialize
from carerota.sources.store import Version
from carerota.sources.tables import create_small_dataframe

_log = logging.getLogger(__name__)

Features = Mapping[str, Column]

_REGULARIZATION = 1e-3
# Round probabilities because the last digits of floating-point sums depend on task completion order.
_PROBABILITY_DIGITS = 6


def train_classifier(
    version: Version, examples: DataFrame, features: Features, label: str
) -> str:
    """Fit a classifier for the boolean ``label``, save it in ``version`` and return its path.

    Features have low cardinality, so examples are first counted per feature and label combination. The
    optimizer then iterates over that small weighted table, producing the same model with a single
    pass over the data. One synthetic example per class keeps the fit well defined on any input.
    """
    example_counts = examples.groupBy(
        _feature_array(features).alias("values"), F.col(label).cast("double")
    ).count()
    prior = create_small_dataframe(
        version.spark,
        [([0.0] * len(features), label_value, 1) for label_value in (0.0, 1.0)],
        example_counts.schema,
    )
    training_df = materialize(
        example_counts.union(prior).orderBy("values", label, "count")
    )
    estimator = LogisticRegression(
        labelCol=label, weightCol="count", regParam=_REGULARIZATION, tol=1e-5
    )
    path = f"{version.folder}/model"
    estimator.fit(training_df.withColumn("features", array_to_vector("values"))).save(
        path
    )
    return path


def score(model_path: str, df: DataFrame, features: Features) -> DataFrame:
    """Add the positive-class ``probability`` predicted by a saved model."""
    model = LogisticRegressionModel.load(model_path)
    scored_df = model.transform(
        df.withColumn("features", array_to_vector(_feature_array(features)))
    )
    probability = F.round(vector_to_array("probability")[1], _PROBABILITY_DIGITS)
    return scored_df.select(*df.columns, probability.alias("probability"))


def evaluate(holdout_df: DataFrame, label: str) -> DataFrame:
    """Return one row with the row count, positive count and ROC AUC of a scored holdout set.

    The AUC is null unless both classes are present.
    """
    predictions = holdout_df.select("probability", F.col(label).cast("double"))
    row_count, positive_count = predictions.agg(
        F.count("*"), F.count_if(F.col(label) == 1)
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol=label, numBins=0
    )
    auc = evaluator.evaluate(predictions) if 0 < positive_count < row_count else None
    _log.info(
        "area under the ROC curve for %s on %d held-out rows: %s", label, row_count, auc
    )
    schema = "held_out_rows bigint, positives bigint, area_under_roc double"
    return create_small_dataframe(
        holdout_df.sparkSession, [(row_count, positive_count, auc)], schema
    )


def _feature_array(features: Features) -> Column:
    return F.array(
        *(F.coalesce(value.cast("double"), F.lit(0.0)) for value in features.values())
    )
