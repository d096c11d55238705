import os

from pyspark.sql import functions as F

from cardwright.operators import learn
from cardwright.sources.tables import read_table


def test_sport_prediction_recovers_hidden_labels(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    inv = read_table(spark, data_dir, "card_inventory")
    labelled = inv.where(F.col("entity.sport").isNotNull())
    hidden = labelled.sample(fraction=0.2, seed=11).select("item_id", F.col("entity.sport").alias("truth"))
    masked = inv.join(hidden.select("item_id", F.lit(True).alias("h")), "item_id", "left").withColumn(
        "entity", F.when(F.col("h"), F.col("entity").withField("sport", F.lit(None).cast("string")))
        .otherwise(F.col("entity"))
    ).drop("h")
    predicted = learn.predict_missing_sport(masked)
    scored = hidden.join(predicted, "item_id")
    assert scored.count() == hidden.count()
    accuracy = scored.where(F.col("truth") == F.col("sport")).count() / scored.count()
    assert accuracy >= 0.85, accuracy
    assert predicted.select("sport").distinct().join(labelled.select(F.col("entity.sport").alias("sport")).distinct(),
                                                    "sport", "left_anti").count() == 0


def test_review_and_price_models_run(spark, scratch_dir):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    inv = read_table(spark, data_dir, "card_inventory")
    trained = learn.train_review_model(inv)
    assert 0.0 <= trained.score <= 1.0
    trained.save(spark, scratch_dir + "/review")
    assert spark.read.json(scratch_dir + "/review/evaluation").count() == 1
    prices = learn.recommend_prices(inv, read_table(spark, data_dir, "price_approvals"))
    assert prices.where(F.col("recommended_price") <= 0).count() == 0
