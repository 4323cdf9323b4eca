"""A classifier that learns the class of posts from their words, to label posts without a lexicon."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import CLASSES

#: Hashed word features.  The model's size is three weights for each, whatever it learns from.
FEATURES = 1 << 16


def fit_class_model(labelled: DataFrame) -> PipelineModel:
    """Learn from (text, sentiment); a null text is empty.

    One empty text of each class is added, so that the model knows all classes
    even if few or no posts are given.
    """
    classes = F.array(*map(F.lit, CLASSES))
    rows = labelled.select(F.coalesce("text", F.lit("")).alias("text"), "sentiment")
    every_class = labelled.sparkSession.range(1).select(F.lit("").alias("text"), F.explode(classes).alias("sentiment"))
    rows = rows.union(every_class).withColumn("label", (F.array_position(classes, F.col("sentiment")) - 1).cast("double"))
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{M}\p{Nd}_']+")
    counts = HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True)
    weights = LogisticRegression(family="multinomial", regParam=0.002, maxIter=40)
    return Pipeline(stages=[words, counts, weights]).fit(rows.where("label >= 0"))


def predict_classes(posts: DataFrame, model: PipelineModel) -> DataFrame:
    """`posts` with the class `predicted` from `text` alone; a null text is empty."""
    rows = posts.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    predicted = F.get(F.array(*map(F.lit, CLASSES)), F.col("prediction").cast("int"))
    return model.transform(rows).select("row.*", predicted.alias("predicted"))
