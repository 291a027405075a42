"""Review classifiers with MLlib pipelines.

Feature and label columns are built with native expressions; fitting and
scoring are MLlib ``Pipeline`` stages, so training is distributed and the
outputs are flat columns (vectors are unpacked before anything is written).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.calendar import date_of_text, epoch_seconds
from tessera.functions.text import space_token_count
from tessera.plans.common import result_path
from tessera.session import stored
from tessera.sources.sinks import write_csv
from tessera.sources.tables import Tables

HELPFUL_SHARE = 0.9
KEYWORD = "Spark"


def assemble_features(df: DataFrame, columns: list[str], output: str = "features") -> DataFrame:
    """Pack numeric and Boolean columns into one feature vector."""
    cast = df.select("*", *[F.col(c).cast("double").alias(f"_f_{c}") for c in columns])
    return (VectorAssembler(inputCols=[f"_f_{c}" for c in columns], outputCol=output)
            .transform(cast).drop(*[f"_f_{c}" for c in columns]))


def _helpful_label(share: float):
    ratio = F.col("helpfulness_numerator") / F.col("helpfulness_denominator")
    return F.when(ratio > F.lit(share), 1.0).otherwise(0.0)


def helpfulness_labels(reviews: DataFrame, share: float = HELPFUL_SHARE) -> DataFrame:
    """Training rows: reviews with votes and text; feature = text length in
    characters, label = 1.0 when helpful votes / all votes > ``share``."""
    voted = reviews.where((F.col("helpfulness_denominator") > 0) & F.col("text").isNotNull())
    return voted.select("review_id", "text",
                        F.length("text").cast("double").alias("feature"),
                        _helpful_label(share).alias("label"))


def _logistic(features: list[str]) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                           regParam=0.0, threshold=0.5),
    ])


def helpfulness_classifier(reviews: DataFrame, share: float = HELPFUL_SHARE) -> DataFrame:
    """Logistic regression of the label on text length, scored on its own
    training rows; probability of label 1.0 and the prediction as columns."""
    train = helpfulness_labels(reviews, share)
    model = _logistic(["feature"]).fit(train)
    scored = model.transform(train)
    return scored.select("review_id", "text", "label",
                         vector_to_array("probability")[1].alias("probability"),
                         F.col("prediction"))


def text_features(reviews: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    return reviews.select("*",
                          space_token_count("text").cast("double").alias("n_words"),
                          F.col("text").contains(keyword).cast("double").alias("has_keyword"))


def text_classifier(reviews: DataFrame, keyword: str = KEYWORD,
                    share: float = HELPFUL_SHARE) -> DataFrame:
    """Fit on reviews with votes (label from the helpful share), predict the
    reviews without votes from word count and keyword presence."""
    with_text = text_features(reviews.where(F.col("text").isNotNull()), keyword)
    train = (with_text.where(F.col("helpfulness_denominator") > 0)
             .withColumn("label", _helpful_label(share)))
    unlabelled = with_text.where(F.col("helpfulness_denominator") == 0)
    model = _logistic(["n_words", "has_keyword"]).fit(train)
    return model.transform(unlabelled).select("review_id", "prediction")


def _exact_fit(counted: DataFrame, features: list[str]):
    """Maximum-likelihood logistic regression over rows that stand for ``n`` equal
    ones. Equal rows are added up first, so fitting takes time in proportion to
    the different feature values, not to the rows."""
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(counted)
    return LogisticRegression(weightCol="n", maxIter=500, tol=1e-12).fit(vectors)


def helpfulness_holdout(reviews: DataFrame, split: int = epoch_seconds(2018), share: float = HELPFUL_SHARE) -> DataFrame:
    """One row that judges the helpfulness model: fitted on the reviews before
    ``split`` (Unix seconds) and tested on the later ones.

    accuracy is the share of right predictions, auc the chance that a helpful
    review is ranked above another one. Both are null without reviews on both sides."""
    voted = reviews.where((F.col("helpfulness_denominator") > 0) & F.col("text").isNotNull())
    counted = stored(voted.groupBy(F.length("text").cast("double").alias("feature"), _helpful_label(share).alias("label"),
                                   (F.col("time") >= split).alias("later")).agg(F.count(F.lit(1)).cast("double").alias("n")), "lengths")
    sizes = counted.select(*[F.coalesce(F.sum(F.when(side, F.col("n"))), F.lit(0)).cast("long").alias(name)
                             for name, side in (("n_train", ~F.col("later")), ("n_test", F.col("later")))])
    row = sizes.first()
    accuracy = auc = None
    if row["n_train"] and row["n_test"]:
        model = _exact_fit(counted.where("NOT later"), ["feature"])
        scored = model.transform(VectorAssembler(inputCols=["feature"], outputCol="features").transform(counted.where("later")))
        accuracy = scored.agg(F.sum(F.when(F.col("prediction") == F.col("label"), F.col("n")).otherwise(0)) / F.sum("n")).first()[0]
        auc = BinaryClassificationEvaluator(weightCol="n", numBins=0).evaluate(scored)
    return sizes.select("*", F.lit(accuracy).cast("double").alias("accuracy"), F.lit(auc).cast("double").alias("auc"))


def failure_forecast(robots: DataFrame, failures: DataFrame, first: str = "2017-01-01", day: str = "2023-01-01") -> DataFrame:
    """For every robot, the chance that it fails within the seven days from ``day`` on.

    Failure days in the 30 and 365 days before are the features of a logistic
    regression. It learns from every robot at the first day of each month from
    ``first`` up to the month before ``day``. A failure day is sent only to the
    months that it counts for."""
    months = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(day).cast("date"), F.expr("INTERVAL 1 MONTH")))
    failed = failures.select("robot_id", date_of_text("date").alias("f")).where("f IS NOT NULL").distinct()
    near = failed.select("robot_id", "f", F.explode(F.expr("sequence(trunc(f - 6, 'MM'), f + 365, INTERVAL 1 MONTH)")).alias("d"))
    ago = F.date_diff("d", "f")
    counts = near.groupBy("robot_id", "d").agg(F.count_if(ago.between(1, 30)).alias("days_30"), F.count_if(ago.between(1, 365)).alias("days_365"),
                                               F.count_if(ago.between(-6, 0)).alias("soon"))
    rows = stored(robots.select("robot_id", months.alias("d")).join(counts, ["robot_id", "d"], "left").na.fill(0), "robot_months")
    last = F.lit(day).cast("date")
    counted = (rows.where(F.col("d") < last).groupBy("days_30", "days_365", (F.col("soon") > 0).cast("double").alias("label"))
               .agg(F.count(F.lit(1)).cast("double").alias("n")))
    current = rows.where(F.col("d") == last).select("robot_id", "days_30", "days_365")
    if current.isEmpty():
        return current.withColumn("probability", F.lit(None).cast("double"))
    model = _exact_fit(counted, ["days_30", "days_365"])
    odds = model.intercept + sum(F.col(c) * float(w) for c, w in zip(("days_30", "days_365"), model.coefficients))
    return current.withColumn("probability", 1 / (1 + F.exp(-odds)))


# ------------------------------------------------------------------ jobs

def ml_helpfulness_holdout_job(spark: SparkSession, root: str) -> DataFrame:
    return helpfulness_holdout(Tables(spark, root).reviews)


def ml_failure_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return failure_forecast(t.robots, t.failures)


def ml_helpfulness_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return helpfulness_labels(Tables(spark, root).reviews)


def ml_helpfulness_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    """Fit, score and write the predictions as flat CSV columns with a header."""
    scored = helpfulness_classifier(Tables(spark, root).reviews)
    write_csv(scored, result_path(spark, "ml_helpfulness_classifier", root), header=True)
    return scored


def ml_text_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    return text_classifier(Tables(spark, root).reviews)


# ---------------------------------- the same results as DuckDB statements

ML_HELPFULNESS_LABELS_SQL = """
SELECT review_id, text, CAST(length(text) AS DOUBLE) AS feature,
       CASE WHEN helpfulness_numerator / helpfulness_denominator > 0.9 THEN 1.0 ELSE 0.0 END AS label
FROM reviews WHERE helpfulness_denominator > 0 AND text IS NOT NULL
"""
