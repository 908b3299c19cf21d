"""Walk-forward test of the total model: every season is predicted from earlier ones only."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions.columns import season_from_game_id
from hoopline.operators import model

PREDICTIONS = ("game_id STRING, label DOUBLE, prediction DOUBLE, book_total DOUBLE, n_train_games BIGINT, "
               "baseline DOUBLE, season STRING")


def season_predictions(rows: DataFrame, book_totals: DataFrame, path: str, params: dict | None = None,
                       at_once: int = 8) -> DataFrame:
    """Predict each season's games with a model of all earlier seasons, and write them to ``path``.

    ``rows`` are the model's rows, ``book_totals`` has ``book_total`` per game. Scaling, trees and
    the mean to compare with come from earlier seasons alone, so later games never change a
    prediction. A game's prediction is the mean over its rows. Seasons are fitted ``at_once`` at a
    time, since boosting is a chain of small jobs that leaves most of a cluster idle. The first
    season has nothing to learn from and is not predicted.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("season", season_from_game_id("game_id")).checkpoint()
    seasons = sorted(r.season for r in rows.select("season").distinct().collect())

    @inheritable_thread_target(spark)
    def predict(season: str) -> None:
        earlier = rows.where(F.col("season") < season).drop("season").withColumn("is_train", F.lit(True))
        fitted = model.train_total_model(earlier, params=params)
        known = earlier.groupBy("game_id").agg(F.first("label").alias("label")).agg(
            F.count("*").alias("n_train_games"), F.avg("label").alias("baseline"))
        (fitted.transform(rows.where(F.col("season") == season))
         .groupBy("game_id").agg(F.first("label").alias("label"), F.avg("prediction").alias("prediction"))
         .join(book_totals, "game_id", "left").crossJoin(F.broadcast(known))
         .write.mode("overwrite").parquet(f"{path}/season={season}"))

    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(predict, seasons[1:]))
    if len(seasons) < 2:
        return spark.createDataFrame([], PREDICTIONS)
    return spark.read.schema(PREDICTIONS).parquet(path)


def season_report(predictions: DataFrame) -> DataFrame:
    """Per season: the error of the model, of the training mean and of the book's total.

    ``hit_rate`` is the share of games that end on the side of the book's total where the model
    saw them; games with either number on the total itself don't count.
    """
    label, guess, book = F.col("label"), F.col("prediction"), F.col("book_total")
    sides = F.when((label != book) & (guess != book), ((label > book) == (guess > book)).cast("double"))
    return predictions.groupBy("season").agg(
        F.first("n_train_games").alias("n_train_games"), F.count("*").alias("n_games"),
        F.avg(F.abs(guess - label)).alias("mae"), F.avg(F.abs(F.col("baseline") - label)).alias("baseline_mae"),
        F.avg(F.abs(book - label)).alias("book_mae"), F.avg(sides).alias("hit_rate"))
