"""Game-total model: training rows, split, scaling, MLlib boosted trees, scoring.

Scaling statistics are fitted on training rows only and stored with the model,
so scoring never refits. The split hashes the game id, so both rows of a game
land on the same side and reruns give the same split.
"""

from __future__ import annotations

import json
import logging
import math
import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from hoopline.functions.columns import div

log = logging.getLogger(__name__)

ID_COLUMNS = ("game_id", "team_id", "label", "is_train", "is_validation")

# Interactions of team-game rates, each produced only when both inputs exist.
INTERACTIONS = {
    "off_def_ratio": ("off_rating", "def_rating", "ratio"),
    "pace_x_efg": ("pace", "efg_pct", "product"),
    "tov_x_ts": ("tov_pct", "ts_pct", "product"),
}


def interaction_features(rows: DataFrame, suffix: str = "") -> DataFrame:
    cols = set(rows.columns)
    out = {}
    for name, (a, b, kind) in INTERACTIONS.items():
        a, b = a + suffix, b + suffix
        if a in cols and b in cols:
            out[name] = div(a, b) if kind == "ratio" else F.col(a) * F.col(b)
    return rows.withColumns(out) if out else rows


def split_flag(game_id: str = "game_id", seed: int = 42, share: float = 0.8, salt: str = "") -> F.Column:
    """Deterministic per-game draw: true for about ``share`` of the games."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), F.col(game_id)), F.lit(1_000_000))
    return bucket < F.lit(int(share * 1_000_000))


def train_test_split(rows: DataFrame, seed: int = 42, share: float = 0.8) -> DataFrame:
    return rows.withColumn("is_train", split_flag(seed=seed, share=share))


def feature_columns(rows: DataFrame) -> list[str]:
    return [f.name for f in rows.schema.fields
            if f.name not in ID_COLUMNS and isinstance(f.dataType, NumericType)]


def fit_scaling(rows: DataFrame, features: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each feature over training rows (0 or null -> 1)."""
    train = rows.filter("is_train")
    agg = train.agg(*[e for c in features for e in (
        F.avg(F.col(c).cast("double")).alias(f"m|{c}"),
        F.stddev_pop(F.col(c).cast("double")).alias(f"s|{c}"))]).collect()[0].asDict()
    stats = {}
    for c in features:
        mean = agg[f"m|{c}"]
        sd = agg[f"s|{c}"]
        stats[c] = (0.0 if mean is None else float(mean), 1.0 if not sd else float(sd))
    return stats


def apply_scaling(rows: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    return rows.withColumns({
        c: (F.coalesce(F.col(c).cast("double"), F.lit(m)) - F.lit(m)) / F.lit(s)
        for c, (m, s) in stats.items()})


def standardize_features(rows: DataFrame) -> DataFrame:
    """Mean-fill and z-score every feature with training-row statistics."""
    return apply_scaling(rows, fit_scaling(rows, feature_columns(rows)))


# Boosting settings of the total model: rounds, shrinkage, tree depth, rows per
# leaf, row and feature sampling, seed, rounds without validation gain before
# stopping, and the share of games that measures the gain.
BOOST_PARAMS = dict(rounds=200, learning_rate=0.05, max_depth=8, min_rows_per_leaf=3,
                    row_sample=0.8, feature_sample=0.8, seed=42, patience=20, validation_share=0.2)


class TotalModel:
    """A trained game-total model: scaling statistics, base score and shrunk trees.

    Boosting starts from the training mean and adds ``learning_rate`` times each
    tree's prediction, every tree included, so no single deep tree dominates.
    Scoring reuses the stored statistics and never refits.
    """

    def __init__(self, features: list[str], stats: dict[str, tuple[float, float]],
                 trees: list, base: float, learning_rate: float, baseline: float,
                 path: str | None = None):
        self.features = features
        self.stats = stats
        self.trees = trees
        self.base = base
        self.learning_rate = learning_rate
        self.baseline = baseline
        self.path = path

    def vectors(self, rows: DataFrame) -> DataFrame:
        scaled = apply_scaling(rows, self.stats)
        return VectorAssembler(inputCols=self.features, outputCol="features",
                               handleInvalid="keep").transform(scaled)

    def transform(self, rows: DataFrame) -> DataFrame:
        out = self.vectors(rows)
        terms = []
        for i, tree in enumerate(self.trees):
            tree.setPredictionCol(f"_tree{i}")
            out = tree.transform(out)
            terms.append(F.col(f"_tree{i}"))
        total = F.lit(self.base)
        for t in terms:
            total = total + F.lit(self.learning_rate) * t
        return out.withColumn("prediction", total).drop(*[f"_tree{i}" for i in range(len(terms))])

    @property
    def feature_importances(self) -> list[float]:
        """Mean of the trees' normalised importances."""
        if not self.trees:
            # No tree beat the training mean: no feature counts more than another.
            return [1.0 / max(len(self.features), 1)] * len(self.features)
        acc = [0.0] * len(self.features)
        for tree in self.trees:
            for i, v in enumerate(tree.featureImportances.toArray().tolist()):
                acc[i] += v
        return [v / len(self.trees) for v in acc]

    def save(self, path: str) -> str:
        spark = SparkSession.getActiveSession()
        PipelineModel(self.trees).write().overwrite().save(f"{path}/trees")
        meta = {"features": self.features, "stats": self.stats, "base": self.base,
                "learning_rate": self.learning_rate, "baseline": self.baseline,
                "params": BOOST_PARAMS}
        spark.createDataFrame([(json.dumps(meta),)], "meta STRING").coalesce(1) \
            .write.mode("overwrite").text(f"{path}/meta")
        self.path = path
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TotalModel":
        try:
            meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
            trees = list(PipelineModel.load(f"{path}/trees").stages)
        except Exception as exc:
            raise RuntimeError(f"no trained total model at {path}") from exc
        stats = {k: tuple(v) for k, v in meta["stats"].items()}
        return cls(meta["features"], stats, trees, meta["base"], meta["learning_rate"],
                   meta["baseline"], path)


def train_total_model(rows: DataFrame, model_dir: str | None = None,
                      params: dict | None = None) -> TotalModel:
    """Boost regression trees for the game total on training rows.

    Each round fits one MLlib tree (row and feature sampling, at least
    ``min_rows_per_leaf`` rows per leaf) to the current residuals of the
    training rows; predictions of every row then move by ``learning_rate``
    times that tree. A fifth of the training games is held back as the
    validation slice: boosting stops once its error has not fallen for
    ``patience`` rounds. The trees up to its lowest error are kept if their gain
    over the training mean is clear (two standard errors); otherwise the model
    is the mean, since chance gains on few games make new predictions worse.
    Test rows are never seen while fitting. Lineage is cut with ``checkpoint()``
    in the session's checkpoint folder every few rounds.
    """
    from pyspark.ml.regression import RandomForestRegressor

    p = {**BOOST_PARAMS, **(params or {})}
    if rows.limit(1).count() == 0:
        raise ValueError("the training table is empty")
    if "is_train" not in rows.columns:
        rows = train_test_split(rows)
    features = feature_columns(rows)
    stats = fit_scaling(rows, features)
    train = rows.filter("is_train").withColumn(
        "is_validation", split_flag(share=p["validation_share"], salt="validation"))
    # Boosting starts from the training mean; the tree-less model is the first
    # candidate, so trees are kept only when they beat it on the validation slice.
    base = float(train.select(F.avg("label")).first()[0])
    model = TotalModel(features, stats, [], base, p["learning_rate"], base)
    # Row sampling follows the partition layout: the same rows and shuffle settings give
    # the same trees.
    state = (model.vectors(train)
             .repartition("game_id", "team_id")
             .sortWithinPartitions("game_id", "team_id")
             .select("features", "label", "is_validation")
             .withColumn("pred", F.lit(base)).checkpoint())
    first = state.filter("is_validation").select(
        F.avg((F.col("label") - F.col("pred")) ** 2)).first()[0]
    best_err, best_k, since = (math.inf if first is None else first), 0, 0
    trees = []
    # Without a game to fit or one to measure the gain, the mean is all that can be learned.
    sides = state.select("is_validation").distinct().count()
    for m in range(p["rounds"] if sides == 2 else 0):
        fit_rows = state.filter(~F.col("is_validation")).withColumn(
            "resid", F.col("label") - F.col("pred"))
        tree = RandomForestRegressor(
            featuresCol="features", labelCol="resid", predictionCol="_t", numTrees=1,
            bootstrap=False, subsamplingRate=p["row_sample"],
            featureSubsetStrategy=str(p["feature_sample"]), maxDepth=p["max_depth"],
            minInstancesPerNode=p["min_rows_per_leaf"], seed=p["seed"] + m).fit(fit_rows)
        trees.append(tree)
        previous = state
        state = tree.transform(state).withColumn(
            "pred", F.col("pred") + p["learning_rate"] * F.col("_t")).drop("_t")
        state = state.checkpoint() if (m + 1) % 10 == 0 else state.persist()
        error = (F.col("label") - F.col("pred")) ** 2
        gain = (F.col("label") - F.lit(base)) ** 2 - error
        err, *gained = state.filter("is_validation").select(
            F.avg(error), F.avg(gain), F.stddev_samp(gain), F.count("*")).first()
        previous.unpersist()
        if err is not None and err < best_err:
            best_err, best_k, since, best_gain = err, m + 1, 0, gained
        else:
            since += 1
            if since >= p["patience"]:
                break
    model.trees = trees[:best_k] if best_k and _is_clear(*best_gain) else []
    log.info("trained total model: %d features, %d of %d trees kept, params %s",
             len(features), len(model.trees), len(trees), p)
    if model_dir:
        model.save(f"{model_dir.rstrip('/')}/total_model_{uuid.uuid4().hex}")
    return model


def _is_clear(mean: float, deviation: float | None, n: int, errors: float = 2.0) -> bool:
    """Whether a mean gain over ``n`` rows exceeds so many of its standard errors."""
    return n > 1 and mean > errors * (deviation or 0.0) / math.sqrt(n)


def predict_totals(model: TotalModel | None, rows: DataFrame) -> DataFrame:
    if model is None:
        raise RuntimeError("no trained total model: train one first")
    return model.transform(rows).select("game_id", "team_id",
                                        F.col("prediction").alias("predicted_total"))


def regression_metrics(scored: DataFrame, label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    ok = scored.filter(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    err = F.col(label) - F.col(prediction)
    agg = ok.agg(F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
                 F.count("*").cast("double").alias("n"))
    return agg.selectExpr("stack(3, 'mae', mae, 'rmse', rmse, 'n', n) as (metric, value)")


def evaluate(model: TotalModel, rows: DataFrame) -> DataFrame:
    """Held-out MAE and RMSE with the always-the-training-mean baseline beside them."""
    test = rows.filter(~F.col("is_train"))
    scored = model.transform(test).withColumn("_base", F.lit(model.baseline))
    err, base = F.col("label") - F.col("prediction"), F.col("label") - F.col("_base")
    agg = scored.agg(F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
                     F.avg(F.abs(base)).alias("mae_b"), F.sqrt(F.avg(base * base)).alias("rmse_b"),
                     F.count("*").alias("n"))
    out = agg.selectExpr("stack(2, 'mae', mae, mae_b, 'rmse', rmse, rmse_b) "
                         "as (metric, value, baseline)", "n as n_test")
    return out


def feature_importance(model: TotalModel) -> DataFrame:
    """Importances (non-negative, summing to 1) ranked descending, ties by name."""
    spark = SparkSession.getActiveSession()
    imp = model.feature_importances
    total = sum(imp) or 1.0
    rows = sorted(((f, float(v) / total) for f, v in zip(model.features, imp)),
                  key=lambda t: (-t[1], t[0]))
    data = [(f, v, i + 1, i < 10) for i, (f, v) in enumerate(rows)]
    return spark.createDataFrame(data, "feature STRING, importance DOUBLE, rank INT, top10 BOOLEAN")


def importance_tiers(importances: DataFrame) -> DataFrame:
    """Cumulative share in importance order and a High / Medium / Low tier.

    The table has one row per model feature, so its running sum is a single
    ordered window over a table whose size is the feature count.
    """
    from pyspark.sql import Window
    w = Window.orderBy(F.desc("importance"), "feature").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    out = importances.withColumn(
        "cumulative", F.least(F.lit(1.0), F.try_divide(F.sum("importance").over(w),
                                                       F.sum("importance").over(everything))))
    return out.select("feature", "importance", "cumulative",
                      F.when(F.col("cumulative") <= 0.5, "High")
                      .when(F.col("cumulative") <= 0.8, "Medium").otherwise("Low").alias("tier"))
