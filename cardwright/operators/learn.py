"""Learned helpers: sport prediction, review flags and price recommendations.

All three are Spark ML pipelines trained and applied on the cluster.  Text
features use a hashed bag of words, so the feature space does not grow with
the vocabulary; every model is evaluated on a held-out random fifth of its
labelled rows and can be saved with that score.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import HashingTF, IndexToString, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwright.operators.listings import apply_price_approvals
from cardwright.operators.merge import typed_record

TEXT_FEATURES = 1 << 18
HOLDOUT_SHARE = 0.2
SEED = 7


@dataclass
class Trained:
    model: PipelineModel
    metric: str
    score: float

    def save(self, spark, path: str) -> None:
        """Save the model with its evaluation score beside it."""
        self.model.write().overwrite().save(f"{path}/model")
        spark.createDataFrame([(self.metric, float(self.score))], "metric string, score double") \
            .write.mode("overwrite").json(f"{path}/evaluation")


def _sport_text() -> Column:
    """Everything but the sport: OCR, subject names and teams, set and manufacturer."""
    names = F.array_join(F.transform("subjects", lambda s: F.concat_ws(" ", s["name"], s["team"], s["position"])), " ")
    return F.concat_ws(" ", F.col("ocr.front"), F.col("ocr.back"), names, F.col("card.set"),
                       F.col("card.manufacturer"), F.col("card.subset"))


def sport_pipeline() -> Pipeline:
    """Fallback text classifier: binary hashed bag of words, multinomial logistic regression."""
    return Pipeline(stages=[
        StringIndexer(inputCol="sport", outputCol="label", handleInvalid="skip"),
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=TEXT_FEATURES, binary=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])


def _sport_rows(inventory: DataFrame) -> DataFrame:
    return inventory.select("item_id", F.col("entity.sport").alias("sport"), _sport_text().alias("text"))


# Evidence kinds, strongest first: a player's own name, then a team name.
EVIDENCE_KINDS = ["player", "team"]


def _evidence(inventory: DataFrame) -> DataFrame:
    """(item_id, sport, rank, value): the names an item carries, by evidence kind."""
    names = F.transform("subjects", lambda s: F.struct(F.lit(0).alias("rank"), s["name"].alias("value")))
    teams = F.transform("subjects", lambda s: F.struct(F.lit(1).alias("rank"), s["team"].alias("value")))
    rows = inventory.select("item_id", F.col("entity.sport").alias("sport"),
                            F.explode(F.concat(names, teams)).alias("e"))
    return rows.select("item_id", "sport", "e.rank", "e.value").where(F.col("value").isNotNull())


def sport_dictionary(inventory: DataFrame) -> DataFrame:
    """Learned evidence: per (rank, name) its most frequent sport among labelled items and its support."""
    votes = _evidence(inventory).where(F.col("sport").isNotNull()).groupBy("rank", "value", "sport").agg(
        F.count(F.lit(1)).alias("n")
    )
    return votes.groupBy("rank", "value").agg(
        F.max(F.struct("n", F.col("sport").alias("s"))).alias("best"), F.sum("n").alias("support")
    ).select("rank", "value", F.col("best.s").alias("dict_sport"), "support")


def train_sport_model(inventory: DataFrame) -> Trained:
    """Sport model scored on a held-out fifth of the labelled items (accuracy)."""
    labelled = inventory.where(F.col("entity.sport").isNotNull())
    train, test = labelled.randomSplit([1 - HOLDOUT_SHARE, HOLDOUT_SHARE], seed=SEED)
    hidden = test.withColumn("entity", F.col("entity").withField("sport", F.lit(None).cast("string")))
    predicted = predict_missing_sport(train.unionByName(hidden))
    truth = test.select("item_id", F.col("entity.sport").alias("truth"))
    scored = truth.join(predicted, "item_id")
    total = scored.count()
    accuracy = scored.where(F.col("truth") == F.col("sport")).count() / total if total else 0.0
    return Trained(sport_pipeline().fit(_sport_rows(labelled)), "accuracy", accuracy)


def predict_missing_sport(inventory: DataFrame) -> DataFrame:
    """A predicted sport for every item whose sport is missing.

    The sport of a known player, else of a known team, learned from the
    labelled items (a keyed aggregation joined back, strongest and best
    supported evidence first); items with no known name fall back to a text
    classifier over OCR, names and set.
    """
    unknown_items = inventory.where(F.col("entity.sport").isNull())
    evidence = _evidence(unknown_items).join(sport_dictionary(inventory), ["rank", "value"])
    by_name = evidence.groupBy("item_id").agg(
        F.min(F.struct("rank", (-F.col("support")).alias("neg_support"), "dict_sport")).alias("best")
    ).select("item_id", F.col("best.dict_sport").alias("dict_sport"))

    labelled = _sport_rows(inventory).where(F.col("sport").isNotNull())
    model = sport_pipeline().fit(labelled)
    labels = model.stages[0].labels
    unknown = _sport_rows(unknown_items).drop("sport").withColumn("sport", F.lit(labels[0] if labels else None))
    by_text = IndexToString(inputCol="prediction", outputCol="text_sport", labels=labels).transform(
        model.transform(unknown)
    ).select("item_id", "text_sport")
    return by_text.join(by_name, "item_id", "left").select(
        "item_id", F.coalesce("dict_sport", "text_sport").alias("sport")
    )


# ---------------------------------------------------------------------------
# Review flags
# ---------------------------------------------------------------------------

def review_threshold(model, inventory: DataFrame) -> float:
    """Probability above which as many past items lie as needed review."""
    past = model.transform(review_features(inventory)).select(vector_to_array(F.col("probability"))[1].alias("p"), "pipeline")
    share = past.agg(F.avg(F.coalesce(F.col("pipeline.review_required"), F.lit(False)).cast("double"))).first()[0] or 0.0
    return past.agg(F.percentile_approx("p", 1 - share, 10_000)).first()[0] or 0.5


def review_features(df: DataFrame) -> DataFrame:
    """Numeric and categorical signals of an extraction's completeness and confidence."""
    def blank(c: Column) -> Column:
        return (c.isNull() | (F.trim(c) == "")).cast("double")

    return df.select(
        "*",
        F.coalesce(F.col("pipeline.confidence"), F.lit("missing")).alias("confidence_label"),
        F.coalesce(F.col("attributes.classification"), F.lit("missing")).alias("class_label"),
        F.coalesce(F.size("subjects"), F.lit(0)).cast("double").alias("n_subjects"),
        blank(F.col("entity.sport")).alias("no_sport"),
        blank(F.col("card.set")).alias("no_set"),
        blank(F.col("card.card_number")).alias("no_number"),
        blank(F.col("images.back.filename")).alias("no_back"),
        F.log1p(F.coalesce(F.length("ocr.front"), F.lit(0)) + F.coalesce(F.length("ocr.back"), F.lit(0))).alias("ocr_len"),
        F.coalesce(F.size("condition.observations"), F.lit(0)).cast("double").alias("n_observations"),
    )


def review_pipeline() -> Pipeline:
    numeric = ["n_subjects", "no_sport", "no_set", "no_number", "no_back", "ocr_len", "n_observations"]
    return Pipeline(stages=[
        StringIndexer(inputCols=["confidence_label", "class_label"], outputCols=["conf_i", "class_i"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["conf_i", "class_i"], outputCols=["conf_v", "class_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["conf_v", "class_v", *numeric], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def train_review_model(inventory: DataFrame) -> Trained:
    rows = review_features(inventory).withColumn(
        "label", F.coalesce(F.col("pipeline.review_required"), F.lit(False)).cast("double")
    )
    train, test = rows.randomSplit([1 - HOLDOUT_SHARE, HOLDOUT_SHARE], seed=SEED)
    scored = review_pipeline().fit(train).transform(test)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored) if not scored.isEmpty() else 0.0
    return Trained(review_pipeline().fit(rows), "areaUnderROC", auc)


def predict_review_required(inventory: DataFrame, records: DataFrame, trained: Trained | None = None) -> DataFrame:
    """Review probability and flag for each delivered record, given in the canonical layout as ``doc``."""
    model = (trained or train_review_model(inventory)).model
    new = records.select(
        "file_name", "record_no", *typed_record(F.col("doc"))
    )
    scored = model.transform(review_features(new))
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "file_name", "record_no", "item_id",
        prob.alias("review_probability"),
        (prob >= review_threshold(model, inventory)).alias("flag"),
    )


# ---------------------------------------------------------------------------
# Price recommendations
# ---------------------------------------------------------------------------


def price_features(df: DataFrame) -> DataFrame:
    def flag(c: Column) -> Column:
        return F.coalesce(c, F.lit(False)).cast("double")

    return df.select(
        "*",
        F.coalesce(F.col("entity.sport"), F.lit("missing")).alias("sport_label"),
        F.coalesce(F.col("card.manufacturer"), F.lit("missing")).alias("maker_label"),
        F.coalesce(F.col("attributes.classification"), F.lit("missing")).alias("class_label"),
        F.coalesce(F.col("card.year"), F.lit(0)).cast("double").alias("year_num"),
        flag(F.col("attributes.rookie")).alias("rookie"),
        flag(F.col("attributes.autograph")).alias("autograph"),
        flag(F.col("attributes.parallel")).alias("parallel"),
        flag(F.col("attributes.memorabilia")).alias("memorabilia"),
        flag(F.col("attributes.serial_numbered")).alias("serial"),
    )


def price_pipeline(categories: int) -> Pipeline:
    """``categories``: the most values that one of the text features has."""
    cats = ["sport_label", "maker_label", "class_label"]
    idx = [c + "_i" for c in cats]
    return Pipeline(stages=[
        StringIndexer(inputCols=cats, outputCols=idx, handleInvalid="keep"),
        VectorAssembler(inputCols=[*idx, "year_num", "rookie", "autograph", "parallel", "memorabilia", "serial"],
                        outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=30, maxDepth=4, maxBins=max(32, categories + 2), seed=SEED),
    ])


def _priced(inventory: DataFrame, approvals: DataFrame) -> DataFrame:
    state = apply_price_approvals(inventory, approvals)
    return price_features(inventory).join(state, "item_id")


def train_price_model(inventory: DataFrame, approvals: DataFrame) -> Trained:
    rows = _priced(inventory, approvals).where(F.col("approved") & (F.col("approved_price") > 0)).withColumn(
        "label", F.log(F.col("approved_price").cast("double"))
    )
    counts = rows.agg(*[F.count_distinct(c) for c in ("sport_label", "maker_label", "class_label")]).first()
    pipeline = price_pipeline(max(counts))
    train, test = rows.randomSplit([1 - HOLDOUT_SHARE, HOLDOUT_SHARE], seed=SEED)
    scored = pipeline.fit(train).transform(test)
    rmse = RegressionEvaluator(metricName="rmse").evaluate(scored) if not scored.isEmpty() else 0.0
    return Trained(pipeline.fit(rows), "rmse_log_price", rmse)


def recommend_prices(inventory: DataFrame, approvals: DataFrame, trained: Trained | None = None) -> DataFrame:
    """A recommended price for listings with neither an approved nor a recommended price."""
    model = (trained or train_price_model(inventory, approvals)).model
    unpriced = _priced(inventory, approvals).where(
        F.col("approved_price").isNull() & F.col("recommended_price").isNull()
    )
    return model.transform(unpriced).select(
        "item_id", F.exp("prediction").cast("decimal(10,2)").alias("recommended_price")
    )
