"""Predict which HN stories will become popular, using features available at submission time."""

import datetime as dt
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.text import link_host
from chatterlake.functions.times import days_before
from chatterlake.silver.hn import deduplicate_items_by_id
from chatterlake.sources.lake import Lake
from chatterlake.sources.scratch import materialize_with_metrics
from chatterlake.sources.table import Table, create_literal_df

_log = logging.getLogger(__name__)

POPULAR_SCORE = 10

# Prior variance of each coefficient. This form makes regularisation weaken as the data grows.
_PRIOR_VARIANCE = 0.1


def stories(items: DataFrame) -> DataFrame:
    """Return the model inputs and ``is_popular`` label for stories with a time and a score."""
    deduplicated = deduplicate_items_by_id(
        items, "type", "time", "title", "url", "by_user", "score"
    )
    scored = deduplicated.filter("type = 'story'").dropna(subset=["time", "score"])
    return scored.select(
        "id",
        "time",
        "title",
        link_host(F.col("url")).alias("host"),
        "by_user",
        (F.col("score") >= POPULAR_SCORE).alias("is_popular"),
    ).fillna("")


def train(
    examples: DataFrame, n_examples: int, n_features: int = 2**18
) -> PipelineModel:
    """Fit a logistic regression on title words, link host and author, hashed to ``n_features``."""
    terms = "concat(words, array('host:' || host, 'by:' || by_user))"
    stages = [
        RegexTokenizer(inputCol="title", outputCol="words", pattern=r"(?U)\W+"),
        SQLTransformer(statement=f"SELECT *, {terms} AS terms FROM __THIS__"),
        HashingTF(
            inputCol="terms", outputCol="features", binary=True, numFeatures=n_features
        ),
        LogisticRegression(
            family="binomial",
            regParam=1 / (_PRIOR_VARIANCE * n_examples),
            standardization=False,
            maxIter=20,
        ),
    ]
    labelled = examples.withColumn("label", F.col("is_popular").cast("double"))
    return Pipeline(stages=stages).fit(labelled)


def area_under_roc(predictions: DataFrame) -> float:
    """Compute the ROC AUC of the predicted ``probability`` against ``is_popular``."""
    labelled = predictions.withColumn("label", F.col("is_popular").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )


class PopularityModel:
    """A lake's saved popularity model, with its held-out predictions and evaluation metrics."""

    def __init__(self, lake: Lake) -> None:
        folder = lake.root / "models/story_popularity"
        self.path = (folder / "model").uri
        self.held_out = Table(
            folder / "held_out",
            {"id": "bigint", "is_popular": "boolean", "probability": "double"},
        )
        self.evaluation = Table(
            folder / "evaluation", {"n_stories": "bigint", "area_under_roc": "double"}
        )

    def learn(self, items: DataFrame, hold_out_from: dt.date) -> None:
        """Train on stories before ``hold_out_from``, save the model, and evaluate on the rest.

        If the training set is empty, no model is saved and every story gets probability 0.5.
        """
        is_train = days_before(F.lit(hold_out_from), F.col("time")) > 0
        examples, metrics = materialize_with_metrics(
            stories(items), "stories", n=F.count_if(is_train)
        )
        held_out = examples.filter(~is_train)
        if metrics["n"]:
            train(examples.filter(is_train), metrics["n"]).write().overwrite().save(
                self.path
            )
            predictions = self.score(held_out)
        else:
            predictions = held_out.withColumn("probability", F.lit(0.5))
        n_stories = self.held_out.replace(predictions).rows
        auc = area_under_roc(self.held_out.read()) if n_stories else None
        _log.info(
            "area under the ROC curve for %d held-out stories: %s", n_stories, auc
        )
        report = [{"n_stories": n_stories, "area_under_roc": auc}]
        self.evaluation.replace(
            create_literal_df(items.sparkSession, report, self.evaluation.columns)
        )

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add the saved model's ``probability`` to rows with the schema of :func:`stories`."""
        scored = PipelineModel.load(self.path).transform(candidates)
        probability = vector_to_array(F.col("probability"))[1].alias("probability")
        return scored.select(*candidates.columns, probability)
