"""Detect mistyped counts with a classifier trained on analysts' verdicts.

A mistyped count is a transient spike or dip, whereas a real revision or backlog causes a permanent level shift. The
features are therefore differences between neighbouring points, log-scaled to make large and small places comparable.
"""

import re
from datetime import date

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.functions.numbers import sorted_median
from casetally.names import PLACE_KEY, PLACE_DAY_KEY
from casetally.operators.combining import join_dimension
from casetally.operators.evaluation import repartition_deterministically
from casetally.operators.series import series_window
from casetally.plans.levels import place_days
from casetally.quality.series import get_latest_verdicts
from casetally.storage.sinks import claim_output_folder
from casetally.storage.workspace import materialize

FIRST_SCORED_DAY = date(2020, 12, 1)

_MODEL_DIR_PATTERN = re.compile("data|metadata|treesMetadata")


def build_point_features(reports: DataFrame) -> DataFrame:
    """Build a ``features`` array for each place-day from its count and the two reports before and after it."""
    window = series_window(PLACE_KEY)
    count, level = F.col("confirmed"), F.col("level")
    offsets = {"far_before": 2, "before": 1, "after": -1, "far_after": -2}
    lag2, lag1, lead1, lead2 = map(F.col, offsets)
    sorted_levels = F.sort_array(
        F.array(level, *[F.coalesce(name, level) for name in offsets])
    )
    features = [
        level,
        level - lag1,
        lead1 - level,
        lead1 - lag1,
        lag1 - lag2,
        lead2 - lead1,
        F.greatest(level - F.greatest(lag1, lead1), F.least(lag1, lead1) - level),
        F.abs(level - sorted_median(sorted_levels)),
        lead1.isNull().cast("double"),
    ]
    return (
        place_days(reports)
        .withColumn("level", F.signum(count) * F.log1p(F.abs(count)))
        .withColumns(
            {
                name: F.lag(level, offset).over(window)
                for name, offset in offsets.items()
            }
        )
        .select(
            *PLACE_DAY_KEY,
            F.array(*map(F.zeroifnull, features))
            .cast("array<float>")
            .alias("features"),
        )
    )


def train(
    features: DataFrame, verdicts: DataFrame
) -> RandomForestClassificationModel | None:
    """Fit a random forest to the labelled points, or return ``None`` unless both classes are present."""
    examples = materialize(features.join(verdicts, list(PLACE_DAY_KEY)))
    class_counts = dict(examples.groupBy("verdict").count().collect())
    if len(class_counts) < 2:
        return None
    training_df = repartition_deterministically(examples, sum(class_counts.values()))
    classifier = RandomForestClassifier(
        numTrees=24, maxDepth=5, minInstancesPerNode=3, seed=0
    )
    label = F.col("verdict").cast("int")
    return classifier.fit(
        training_df.select(
            array_to_vector("features").alias("features"), label.alias("label")
        )
    )


def score(
    features: DataFrame, model: RandomForestClassificationModel | None
) -> DataFrame:
    """Return each point's predicted probability of being corrupt as ``score``, or 0.5 if there is no model."""
    if model is None:
        return features.select(*PLACE_DAY_KEY, F.lit(0.5).alias("score"))
    predictions = model.transform(
        features.withColumn("features", array_to_vector("features"))
    )
    return predictions.select(
        *PLACE_DAY_KEY, vector_to_array("probability")[1].alias("score")
    )


def score_with_saved_model(reports: DataFrame, model_path: str) -> DataFrame:
    """Score all place-days with a model saved by :func:`train_and_score_points`, without retraining."""
    return score(
        build_point_features(reports), RandomForestClassificationModel.load(model_path)
    )


def train_and_score_points(
    reports: DataFrame,
    reviews: DataFrame,
    output: str,
    first_day: date = FIRST_SCORED_DAY,
) -> DataFrame:
    """Train on the verdicts for days before ``first_day``, and score every place-day on or after it.

    The model is saved to ``<output>/model``, overwriting any previous one. Verdicts for the scoring period are
    included in the result but not used for training.
    """
    in_scoring_period = F.col("report_date") >= first_day
    features = materialize(build_point_features(reports))
    verdicts = get_latest_verdicts(reviews)
    model = train(features, verdicts.filter(~in_scoring_period))
    if model is not None:
        claim_output_folder(reports.sparkSession, f"{output}/model", _MODEL_DIR_PATTERN)
        model.write().overwrite().save(f"{output}/model")
    scores = score(features.filter(in_scoring_period), model)
    return join_dimension(scores, verdicts, PLACE_DAY_KEY).select(
        *PLACE_DAY_KEY, "verdict", "score"
    )
