"""Model training and scoring over DataFrames with ``pyspark.ml`` and DataFrame loops.

Jobs take rows with an id, a feature list (``array<double>``) and a target, a
held-out rule, and return scored held-out rows. Fitted parameters are small
(coefficients, centres, trees) and are saved beside each run; training data
stays distributed.
"""

from __future__ import annotations

import math

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression, RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.regression import (
    AFTSurvivalRegression, DecisionTreeRegressor, GBTRegressor, IsotonicRegression, LinearRegression,
    RandomForestRegressor,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.graph import RoundLimitExceeded
from tessera.session import work_dir

SEED = 7


def held_out(df: DataFrame, id_col: str, modulus: int = 5) -> tuple[DataFrame, DataFrame]:
    """(training, test) rows: ids divisible by ``modulus`` are held out."""
    test = F.pmod(F.col(id_col), F.lit(modulus)) == 0
    return df.where(~test), df.where(test)


def with_features(df: DataFrame, features: str = "x") -> DataFrame:
    """Add the ``features`` vector column that ``pyspark.ml`` stages read."""
    return df.withColumn("features", array_to_vector(F.col(features)))


def p1(probability: str = "probability") -> Column:
    """Probability of class 1 from a probability vector."""
    return vector_to_array(F.col(probability))[1]


def logistic_elastic_net(rows: DataFrame, reg: float = 0.3, l1: float = 0.8, iters: int = 10) -> tuple[DataFrame, object]:
    """Binary logistic regression with an elastic-net penalty, scored on held-out rows."""
    train, test = held_out(with_features(rows), "vec_id")
    model = LogisticRegression(regParam=reg, elasticNetParam=l1, maxIter=iters, fitIntercept=True).fit(train)
    scored = model.transform(test)
    out = scored.select("vec_id", F.col("label").cast("int").alias("label"), p1().alias("probability"),
                        (p1() > 0.5).cast("int").alias("prediction"))
    return out, model


def linear_svm(rows: DataFrame, reg: float = 0.01, iters: int = 100) -> DataFrame:
    """Hinge-loss linear classifier with L2 penalty; raw margins on held-out rows."""
    train, test = held_out(with_features(rows), "vec_id")
    model = LinearSVC(regParam=reg, maxIter=iters).fit(train)
    margin = vector_to_array("rawPrediction")[1]
    return model.transform(test).select("vec_id", F.col("label").cast("int").alias("label"), margin.alias("margin"),
                                        (margin > 0).cast("int").alias("prediction"))


def linear_regression(rows: DataFrame, reg: float = 0.3, l1: float = 0.8, iters: int = 10) -> tuple[DataFrame, object]:
    """Elastic-net linear regression with residuals on held-out rows."""
    train, test = held_out(with_features(rows), "vec_id")
    model = LinearRegression(regParam=reg, elasticNetParam=l1, maxIter=iters, labelCol="y").fit(train)
    out = model.transform(test).select("vec_id", "y", "prediction", (F.col("y") - F.col("prediction")).alias("residual"))
    return out, model


def isotonic(rows: DataFrame) -> DataFrame:
    """Increasing isotonic regression of y on slot 0, interpolating between knots."""
    base = rows.select("vec_id", F.col("x")[0].alias("x0"), "y")
    train, test = held_out(base.withColumn("features", array_to_vector(F.array("x0"))), "vec_id")
    model = IsotonicRegression(isotonic=True, labelCol="y").fit(train)
    return model.transform(test).select("vec_id", F.col("x0").alias("x"), "prediction")


def _tree_kwargs(depth: int = 5, bins: int = 32) -> dict:
    return {"maxDepth": depth, "maxBins": bins}


def tree_classifier_model(train: DataFrame):
    return DecisionTreeClassifier(impurity="gini", minInstancesPerNode=1, minInfoGain=0.0, seed=SEED,
                                  **_tree_kwargs()).fit(train)


def classify(rows: DataFrame, kind: str) -> DataFrame:
    """Tree-family binary classifiers on held-out rows: 'tree', 'forest' or 'gbt'."""
    train, test = held_out(with_features(rows), "vec_id")
    if kind == "tree":
        model = tree_classifier_model(train)
        model.write().overwrite().save(work_dir(rows.sparkSession, "tree-classifier"))
        _save_text(rows.sparkSession, model.toDebugString, "tree-classifier-text")
    elif kind == "forest":
        model = RandomForestClassifier(numTrees=10, featureSubsetStrategy="auto", seed=SEED, **_tree_kwargs()).fit(train)
    else:
        model = GBTClassifier(maxIter=10, lossType="logistic", seed=SEED, **_tree_kwargs()).fit(train)
    return model.transform(test).select("vec_id", F.col("label").cast("int").alias("label"),
                                        F.col("prediction").cast("int").alias("prediction"))


def regress(rows: DataFrame, kind: str) -> DataFrame:
    """Tree-family regressors on held-out rows: 'tree', 'forest' or 'gbt'."""
    train, test = held_out(with_features(rows), "vec_id")
    if kind == "tree":
        est = DecisionTreeRegressor(impurity="variance", labelCol="y", seed=SEED, **_tree_kwargs())
    elif kind == "forest":
        est = RandomForestRegressor(numTrees=10, featureSubsetStrategy="auto", labelCol="y", seed=SEED, **_tree_kwargs())
    else:
        est = GBTRegressor(maxIter=10, lossType="squared", labelCol="y", seed=SEED, **_tree_kwargs())
    return est.fit(train).transform(test).select("vec_id", "y", "prediction")


def _save_text(spark, text: str, name: str) -> None:
    spark.createDataFrame([(text,)], "text string").coalesce(1).write.text(work_dir(spark, name))


def saved_model_scoring(rows: DataFrame) -> DataFrame:
    """Fit a tree, save it, load it back and score held-out rows with both."""
    from pyspark.ml.classification import DecisionTreeClassificationModel

    train, test = held_out(with_features(rows), "vec_id")
    model = tree_classifier_model(train)
    path = work_dir(rows.sparkSession, "saved-tree")
    model.write().save(path)
    loaded = DecisionTreeClassificationModel.load(path)
    before = model.transform(test).select("vec_id", F.col("prediction").cast("int").alias("before"))
    after = loaded.transform(test).select("vec_id", F.col("prediction").cast("int").alias("after"))
    return before.join(after, "vec_id")


def survival(rows: DataFrame) -> DataFrame:
    """Weibull accelerated-failure-time regression with censoring and the 0.3 and 0.6 quantiles."""
    data = rows.withColumn("features", array_to_vector("x")).withColumnRenamed("duration", "label")
    model = AFTSurvivalRegression(censorCol="censor", quantileProbabilities=[0.3, 0.6], quantilesCol="q").fit(data)
    q = vector_to_array("q")
    return model.transform(data).select("event_id", "prediction", q[0].alias("q30"), q[1].alias("q60"))


def dot(w: list[float], x: str = "x") -> Column:
    """``w . x`` as a JVM-side expression."""
    return sum((F.col(x)[i] * F.lit(float(wi)) for i, wi in enumerate(w)), F.lit(0.0))


def sum_vector(df: DataFrame, expr_of_slot, width: int) -> list[float]:
    """Per-slot sums of ``expr_of_slot(i)`` in one aggregate (a gradient, for instance)."""
    row = df.agg(*[F.sum(expr_of_slot(i)).alias(f"g{i}") for i in range(width)], F.count(F.lit(1)).alias("_n")).first()
    return [row[f"g{i}"] or 0.0 for i in range(width)] + [row["_n"]]


def plain_logistic(rows: DataFrame, rounds: int = 5, width: int = 8) -> list[float]:
    """Full-batch logistic steps on labels +-1: ``w -= sum((sigmoid(y w.x) - 1) y x)``, no intercept."""
    w = [0.0] * width
    data = rows.select("x", F.when(F.col("y") > 0, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("s")).persist()
    for _ in range(rounds):
        coef = (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("s") * dot(w))) - F.lit(1.0)) * F.col("s")
        g = sum_vector(data, lambda i: coef * F.col("x")[i], width)[:width]
        w = [wi - gi for wi, gi in zip(w, g)]
    data.unpersist()
    return w


def gradient_descent_linear(rows: DataFrame, width: int = 8, step: float = 1.0, reg: float = 0.01,
                            max_rounds: int = 100, tol: float = 0.001) -> tuple[list[float], int]:
    """Least squares by full-batch gradient descent, step ``step / sqrt(t)`` and L2 penalty.

    The full-batch gradient ``(X^T X w - X^T y) / n`` depends on the rows only
    through ``X^T X``, ``X^T y`` and ``n``; one distributed pass computes them,
    so every round costs a ``width x width`` product instead of a scan.
    """
    x, y = F.col("x"), F.col("y")
    aggs = [F.sum(x[i] * x[j]).alias(f"g{i}_{j}") for i in range(width) for j in range(width)]
    aggs += [F.sum(x[i] * y).alias(f"b{i}") for i in range(width)] + [F.count(F.lit(1)).alias("_n")]
    row = rows.agg(*aggs).first()
    n = row["_n"] or 1
    gram = [[row[f"g{i}_{j}"] or 0.0 for j in range(width)] for i in range(width)]
    xty = [row[f"b{i}"] or 0.0 for i in range(width)]
    w = [0.0] * width
    rounds = 0
    for t in range(1, max_rounds + 1):
        g = [(sum(gram[i][j] * w[j] for j in range(width)) - xty[i]) / n for i in range(width)]
        s_t = step / math.sqrt(t)
        new = [wi * (1 - s_t * reg) - s_t * gi for wi, gi in zip(w, g)]
        rounds = t
        diff = math.sqrt(sum((a - b) ** 2 for a, b in zip(new, w)))
        norm = math.sqrt(sum(a * a for a in new))
        w = new
        if diff < tol * max(1.0, norm):
            break
    return w, rounds


def train_validation(rows: DataFrame) -> DataFrame:
    """Linear regression settings over a twelve-point grid, scored by RMSE on one validation split."""
    train, valid = held_out(with_features(rows), "vec_id")
    train, valid = train.persist(), valid.persist()
    results = []
    for reg in (0.1, 0.01):
        for intercept in (True, False):
            for l1 in (0.0, 0.5, 1.0):
                model = LinearRegression(regParam=reg, fitIntercept=intercept, elasticNetParam=l1, labelCol="y").fit(train)
                rmse = model.transform(valid).agg(F.sqrt(F.avg((F.col("y") - F.col("prediction")) ** 2))).first()[0]
                results.append((reg, intercept, l1, float(rmse)))
    best = min(range(len(results)), key=lambda i: (results[i][3], i))
    rows_out = [(r[0], r[1], r[2], r[3], i == best) for i, r in enumerate(results)]
    return rows.sparkSession.createDataFrame(
        rows_out, "penalty double, intercept boolean, l1_share double, rmse double, chosen boolean")


class _ZeroParams(Params):
    max_iter = Param(Params._dummy(), "max_iter", "iteration limit (not used by fitting)",
                     typeConverter=TypeConverters.toInt)

    def __init__(self):
        super().__init__()
        self._setDefault(max_iter=100)


class ZeroWeightModel(Model, _ZeroParams, DefaultParamsReadable, DefaultParamsWritable):
    """Scores raw margins ``(-m, m)`` with ``m = w . x`` and predicts 1 when ``m > 0``."""

    weights = Param(Params._dummy(), "weights", "fitted weights", typeConverter=TypeConverters.toListFloat)

    def __init__(self, weights: list[float] | None = None):
        super().__init__()
        if weights is not None:
            self._set(weights=weights)

    def _transform(self, df: DataFrame) -> DataFrame:
        m = dot(self.getOrDefault(self.weights))
        return df.withColumn("raw", F.array(F.lit(0.0) - m, m)).withColumn("prediction", (m > 0).cast("int"))


class ZeroWeightEstimator(Estimator, _ZeroParams, DefaultParamsReadable, DefaultParamsWritable):
    """A user-defined estimator with a parameter; fitting yields zero weights of the feature width."""

    def _fit(self, df: DataFrame) -> ZeroWeightModel:
        width = df.select(F.max(F.size("x"))).first()[0] or 0
        model = ZeroWeightModel([0.0] * width)
        model._set(max_iter=self.getOrDefault(self.max_iter))
        return model


def kmeans_lloyd(points: DataFrame, start: list[list[float]], tol: float = 0.001,
                 max_rounds: int = 100) -> tuple[list[list[float]], list[int]]:
    """Lloyd's k-means from given centres; ties go to the lowest centre; empty centres stay put."""
    centres = [list(c) for c in start]
    width = len(centres[0])
    data = points.select("v").persist()
    for _ in range(max_rounds):
        assigned = data.withColumn("cluster", nearest(centres))
        stats = assigned.groupBy("cluster").agg(
            F.count(F.lit(1)).alias("_n"), *[F.avg(F.col("v")[i]).alias(f"m{i}") for i in range(width)]).collect()
        sizes = [0] * len(centres)
        new = [list(c) for c in centres]
        for r in stats:
            sizes[r["cluster"]] = r["_n"]
            new[r["cluster"]] = [r[f"m{i}"] for i in range(width)]
        moved = sum((a - b) ** 2 for c0, c1 in zip(centres, new) for a, b in zip(c0, c1))
        centres = new
        if moved <= tol:
            data.unpersist()
            return centres, sizes
    data.unpersist()
    raise RoundLimitExceeded(f"k-means did not settle in {max_rounds} rounds")


def nearest(centres: list[list[float]], column: str = "v") -> Column:
    """Index of the nearest centre by squared distance, ties to the lowest index.

    Centres travel as one literal array, and distances are computed with array
    functions, so the expression stays compact for any number of centres.
    """
    cents = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    dists = F.transform(cents, lambda c, j: F.struct(
        F.aggregate(F.zip_with(F.col(column), c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)
        .alias("d"),
        j.alias("j"),
    ))
    return F.array_min(dists)["j"]
