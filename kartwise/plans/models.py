"""Learned and mined jobs: product pair affinity, sentiment from text, daily sales forecast, repeat orders.

The models use Spark ML, so training and scoring are distributed jobs over DataFrames.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import HashingTF, IDF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kartwise.config import ensure_checkpoint_dir
from kartwise.functions import SENTIMENT_LABELS

# -- product pairs ----------------------------------------------------------------------------

MIN_PAIR_BASKETS = 10


def product_pair_affinity(
    lines: DataFrame, min_baskets: int = MIN_PAIR_BASKETS, keep: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Pairs of products bought together in at least ``min_baskets`` baskets.

    Only products found in that many baskets are paired, so the work follows the size of the baskets. ``keep`` may
    materialise the baskets' products, which are read several times.
    """
    items = keep(lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct())
    n = items.select("order_id").distinct().count()
    if n == 0:
        return _empty_pairs(lines)
    singles = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("freq")).where(F.col("freq") >= min_baskets)
    usual = items.join(singles, "product_id", "left_semi")
    first = usual.select("order_id", F.col("product_id").alias("product_a"))
    second = usual.select("order_id", F.col("product_id").alias("product_b"))
    together = first.join(second, "order_id").where(F.col("product_a") < F.col("product_b"))
    pairs = together.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together")).where(F.col("together") >= min_baskets)
    a = singles.select(F.col("product_id").alias("product_a"), F.col("freq").alias("na"))
    b = singles.select(F.col("product_id").alias("product_b"), F.col("freq").alias("nb"))
    joined = pairs.join(a, "product_a").join(b, "product_b")
    total = F.lit(float(n))
    support = F.col("together") / total
    return joined.select(
        "product_a",
        "product_b",
        F.col("together").cast("bigint"),
        support.alias("support"),
        (F.col("together") / F.col("na")).alias("confidence_a_b"),
        (F.col("together") / F.col("nb")).alias("confidence_b_a"),
        (support / ((F.col("na") / total) * (F.col("nb") / total))).alias("lift"),
    )


def _empty_pairs(lines: DataFrame) -> DataFrame:
    return lines.sparkSession.createDataFrame(
        [], "product_a bigint, product_b bigint, together bigint, support double, "
        "confidence_a_b double, confidence_b_a double, lift double"
    )


# -- sentiment from text ----------------------------------------------------------------------

HOLDOUT_MODULUS = 5  # rows whose sheet_row is divisible by this never train the model


@dataclass
class SentimentResult:
    predictions: DataFrame  # feedback_id, predicted_sentiment
    holdout_accuracy: float
    holdout_rows: int
    model: PipelineModel


def _has_text():
    return F.col("feedback_text").isNotNull() & (F.length(F.col("feedback_text")) > 0)


def train_sentiment(feedback: DataFrame, num_features: int = 1 << 15) -> SentimentResult:
    """Learn sentiment from feedback text with the customers' own labels.

    Word unigrams and bigrams are hashed and IDF-weighted, then a multinomial logistic
    regression is fitted on the labelled rows that are not held out. Predictions depend on the
    text alone.
    """
    labelled = feedback.where(_has_text() & F.col("sentiment").isin(*SENTIMENT_LABELS))
    train = labelled.where(F.col("sheet_row") % HOLDOUT_MODULUS != 0)
    holdout = labelled.where(F.col("sheet_row") % HOLDOUT_MODULUS == 0)
    # The label index is fitted apart from the pipeline, so scoring needs the text alone.
    indexer = StringIndexer(inputCol="sentiment", outputCol="label", stringOrderType="alphabetAsc").fit(train)
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="feedback_text", outputCol="words", pattern=r"[^\p{L}\p{N}']+", toLowercase=True),
            NGram(n=2, inputCol="words", outputCol="bigrams"),
            HashingTF(inputCol="words", outputCol="tf1", numFeatures=num_features),
            HashingTF(inputCol="bigrams", outputCol="tf2", numFeatures=num_features),
            VectorAssembler(inputCols=["tf1", "tf2"], outputCol="tf"),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(maxIter=100, regParam=0.01, elasticNetParam=0.0, family="multinomial"),
            IndexToString(inputCol="prediction", outputCol="predicted_sentiment", labels=indexer.labels),
        ]
    )
    model = pipeline.fit(indexer.transform(train))
    scored_holdout = model.transform(holdout)
    stats = scored_holdout.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("predicted_sentiment") == F.col("sentiment")).alias("ok")
    ).first()
    accuracy = (stats["ok"] / stats["n"]) if stats["n"] else float("nan")
    predictions = model.transform(feedback.where(_has_text())).select("feedback_id", "predicted_sentiment")
    return SentimentResult(predictions, accuracy, stats["n"], model)


# -- daily sales forecast ---------------------------------------------------------------------

FORECAST_DAYS = 28


def forecast_daily_sales(daily_sales: DataFrame, horizon: int = FORECAST_DAYS) -> DataFrame:
    """Forecast order counts and sales for the ``horizon`` days after the history.

    One linear model per target over a trend term and day-of-week indicators, fitted on the
    daily history (one row per day). Returns forecast_date, predicted_orders, predicted_sales.
    """
    spark = daily_sales.sparkSession
    ensure_checkpoint_dir(spark)
    # One row per day: computed once and checkpointed, since bounds and both fits read it.
    history = daily_sales.where(F.col("order_date").isNotNull()).select(
        "order_date",
        F.col("total_orders").cast("double").alias("orders"),
        F.coalesce(F.col("total_sales"), F.lit(0)).cast("double").alias("sales"),
    ).checkpoint(eager=True)
    bounds = history.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "forecast_date date, predicted_orders double, predicted_sales double")
    origin: _dt.date = bounds["lo"]
    last: _dt.date = bounds["hi"]

    def features(df: DataFrame, date_col: str) -> DataFrame:
        dow = F.dayofweek(date_col)
        cols = [F.datediff(F.col(date_col), F.lit(origin)).cast("double").alias("t")]
        cols += [(dow == d).cast("double").alias(f"dow{d}") for d in range(2, 8)]
        return df.select("*", *cols)

    names = ["t"] + [f"dow{d}" for d in range(2, 8)]
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    train = assembler.transform(features(history, "order_date"))
    future = spark.range(1, horizon + 1).select(
        F.date_add(F.lit(last), F.col("id").cast("int")).alias("forecast_date")
    )
    scored = assembler.transform(features(future, "forecast_date"))
    for target in ("orders", "sales"):
        model = LinearRegression(featuresCol="features", labelCol=target, predictionCol=f"p_{target}").fit(train)
        scored = model.transform(scored)
    return scored.select(
        "forecast_date",
        F.greatest(F.col("p_orders"), F.lit(0.0)).alias("predicted_orders"),
        F.greatest(F.col("p_sales"), F.lit(0.0)).alias("predicted_sales"),
    )


# -- repeat orders ----------------------------------------------------------------------------

REPEAT_DAYS = 30


@dataclass
class RepeatOrders:
    likelihoods: DataFrame  # customer_id, likelihood, backtest_likelihood
    customers: int  # customers in the backtest
    ordered: int  # those of them who did order again
    mean_likelihood: float | None
    area_under_roc: float | None


def repeat_order_likelihood(orders: DataFrame, days: int = REPEAT_DAYS) -> RepeatOrders:
    """How likely each customer is to order within ``days`` after the last order day, and how well that would have worked before.

    A logistic regression on a customer's number of orders and days since the last one learns who ordered in the newest
    ``days``. The backtest does the same one period earlier, so that it knows nothing of the period that it predicts. Where
    the history is too short to learn from, every likelihood is 0.5.
    """
    spark = orders.sparkSession
    ensure_checkpoint_dir(spark)
    dated = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    dated = dated.select("customer_id", F.to_date("order_date").alias("day"))
    last = dated.agg(F.max("day")).first()[0]
    if last is None:
        none = spark.createDataFrame([], "customer_id bigint, likelihood double, backtest_likelihood double")
        return RepeatOrders(none, 0, 0, None, None)
    ends = [last - _dt.timedelta(days=days * k) for k in range(3)]
    upto = [F.col("day") <= F.lit(end) for end in ends]
    habits = dated.groupBy("customer_id").agg(
        *[F.count_if(known).alias(f"orders{k}") for k, known in enumerate(upto)],
        *[F.datediff(F.lit(end), F.max(F.when(known, F.col("day")))).alias(f"idle{k}") for k, (end, known) in enumerate(zip(ends, upto))],
    ).checkpoint(eager=True)

    def known_at(k: int) -> DataFrame:
        """Customers with an order up to the k-th end; ``label`` says whether they ordered in the period after it."""
        label = (F.col(f"orders{k - 1}") > F.col(f"orders{k}")).cast("double") if k else F.lit(None).cast("double")
        rows = habits.where(F.col(f"orders{k}") > 0)
        rows = rows.select("customer_id", F.log(f"orders{k}").alias("often"), F.log1p(f"idle{k}").alias("idle"), label.alias("label"))
        return VectorAssembler(inputCols=["often", "idle"], outputCol="features").transform(rows)

    def predicted(k: int) -> DataFrame:
        """Likelihoods for the period after the k-th end, learned from the period before it."""
        past = known_at(k + 1)
        if not past.head(1):
            return known_at(k).select("customer_id", "label", F.lit(0.5).alias("chance"))
        model = LogisticRegression(probabilityCol="chances").fit(past)
        return model.transform(known_at(k)).select("customer_id", "label", vector_to_array("chances")[1].alias("chance"))

    backtest = predicted(1).checkpoint(eager=True)
    seen = backtest.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("ordered"), F.avg("chance").alias("mean")).first()
    ordered = int(seen["ordered"] or 0)
    area = BinaryClassificationEvaluator(rawPredictionCol="chance").evaluate(backtest) if 0 < ordered < seen["n"] else None
    both = predicted(0).join(backtest.select("customer_id", F.col("chance").alias("backtest_likelihood")), "customer_id", "left")
    likelihoods = both.select("customer_id", F.col("chance").alias("likelihood"), "backtest_likelihood")
    return RepeatOrders(likelihoods, seen["n"], ordered, seen["mean"], area)
