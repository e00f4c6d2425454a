"""How likely each shop user is to buy on a given day, learned from the days before it."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.operators.behavior import BEHAVIOR_KINDS

#: Days before the day in question over which behaviour is counted.
SPANS = (1, 3, 7)
LONG_AGO = 30


def buying_signs(events: DataFrame, day: dt.date) -> DataFrame:
    """``user_id, bought`` and the signs of every user with an event before ``day``.

    Signs come from earlier days only: how often the user did what in the last days (on a
    logarithmic scale), and how many days ago last.  ``bought`` tells whether the user
    bought something on ``day`` itself.
    """
    age = F.datediff(F.lit(day), F.col("date"))
    signs = []
    for kind in BEHAVIOR_KINDS:
        earlier = (F.col("behavior") == kind) & (age > 0)
        signs += [F.log1p(F.count_if(earlier & (age <= span)).cast("double")).alias(f"{kind}_{span}") for span in SPANS]
        signs.append(F.least(F.coalesce(F.min(F.when(earlier, age)), F.lit(LONG_AGO)), F.lit(LONG_AGO)).cast("double").alias(f"{kind}_age"))
    bought = F.coalesce(F.bool_or((F.col("behavior") == "buy") & (age == 0)), F.lit(False))
    users = events.where(age >= 0).groupBy("user_id").agg(F.bool_or(age > 0).alias("known"), bought.alias("bought"), *signs)
    return users.where("known").drop("known")


def purchase_propensity(events: DataFrame, target: dt.date) -> DataFrame:
    """``user_id, score, bought``: how likely each user with an earlier event is to buy on ``target``, from 0 to 1.

    A logistic regression learns on the day before ``target`` from the days before that.
    If nobody or everybody bought then, or no user was known, all get the same score.
    """
    known, users = buying_signs(events, target - dt.timedelta(days=1)), buying_signs(events, target)
    signs = [c for c in users.columns if c not in ("user_id", "bought")]
    counted = known.agg(F.count("*").alias("users"), F.count_if("bought").alias("buyers")).first()
    if counted["buyers"] in (0, counted["users"]):
        return users.select("user_id", F.lit(counted["buyers"] / max(counted["users"], 1)).alias("score"), "bought")
    vectors = VectorAssembler(inputCols=signs, outputCol="signs")
    learner = LogisticRegression(featuresCol="signs", labelCol="label", regParam=0.001, maxIter=50)
    model = learner.fit(vectors.transform(known.withColumn("label", F.col("bought").cast("double"))))
    likely = vector_to_array(F.col(model.getProbabilityCol())).getItem(1)
    # Rounded, as sums over tasks differ in the last digits from run to run.
    return model.transform(vectors.transform(users)).select("user_id", F.round(likely, 9).alias("score"), "bought")


def ranking_quality(scores: DataFrame) -> float:
    """Of all pairs of a buyer and another user, the part in which the buyer has the higher ``score``; ties count half."""
    rated = scores.select("score", F.col("bought").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(rated)
