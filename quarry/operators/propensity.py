"""How likely a row is to belong to the wanted class, by logistic regression over categories and numbers."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Bucketizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Number columns are cut at these shares of the training rows.
SHARES = [i / 10 for i in range(1, 10)]
MISSING = "(missing)"


def _complete(rows: DataFrame, categories: list[str], numbers: list[str]) -> DataFrame:
    return rows.withColumns({**{c: F.coalesce(c, F.lit(MISSING)) for c in categories},
                             **{c: F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in numbers}})


def fit_propensity(rows: DataFrame, categories: list[str], numbers: list[str], label: str) -> PipelineModel | None:
    """Learn the share of true ``label`` (boolean) from category and number columns.

    Numbers are cut into tenths of equal row counts, so that their effect may rise
    and fall. Missing values are a category and an interval of their own. Values that
    training never met have no effect. Without rows of both classes nothing can be learned: None.
    """
    found = rows.agg(F.count_if(label), F.count_if(~F.col(label)), *[F.percentile_approx(c, SHARES, 10_000) for c in numbers]).first()
    if not found[0] or not found[1]:
        return None
    cut = [Bucketizer(inputCol=c, outputCol=f"{c}_bin", handleInvalid="keep", splits=[-float("inf"), *sorted(set(map(float, cuts or [0.0]))), float("inf")])
           for c, cuts in zip(numbers, found[2:])]
    index = StringIndexer(inputCols=categories, outputCols=[f"{c}_index" for c in categories], handleInvalid="keep", stringOrderType="frequencyDesc")
    places = [f"{c}_index" for c in categories] + [f"{c}_bin" for c in numbers]
    encode = OneHotEncoder(inputCols=places, outputCols=[f"{c}_flags" for c in places], handleInvalid="keep")
    pack = VectorAssembler(inputCols=[f"{c}_flags" for c in places], outputCol="_features")
    learn = LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_probability", regParam=0.001, maxIter=50)
    typed = _complete(rows, categories, numbers).withColumn("_label", F.col(label).cast("double"))
    return Pipeline(stages=[*cut, index, encode, pack, learn]).fit(typed)


def score_propensity(rows: DataFrame, model: PipelineModel | None, label: str) -> DataFrame:
    """``rows`` with ``score``, the estimated probability of a true ``label``; 0.5 without a model."""
    if model is None:
        return rows.withColumn("score", F.lit(0.5))
    categories = model.stages[-4].getInputCols()
    numbers = [stage.getInputCol() for stage in model.stages[:-4]]
    typed = _complete(rows, categories, numbers)
    return model.transform(typed).withColumn("score", vector_to_array("_probability")[1]).select(*rows.columns, "score")


def held_out_ranking(scored: DataFrame, label: str, score: str) -> DataFrame:
    """One row: rows, those with a true label, their share, the mean score, and the chance that a true row outranks a false one.

    Equal scores count half. Rows are counted per score first, so ties cost nothing.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    counts = scored.agg(F.count("*").alias("n_rows"), F.count_if(label).alias("n_true"), F.avg(F.col(label).cast("double")).alias("share"),
                        F.avg(score).alias("mean_score"))
    n, true = counts.first()[:2]
    area = None
    if 0 < true < n:
        rows = scored.select(F.col(score).alias("rawPrediction"), F.col(label).cast("double").alias("label"))
        area = BinaryClassificationEvaluator(numBins=0).evaluate(rows)
    return counts.withColumn("ranking", F.lit(area).cast("double"))
