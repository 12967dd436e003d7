"""Models trained on the order history with Spark ML.

Features are built with DataFrame joins and aggregates (items are summed
per order where they sit, partitioned on order_id), and the models are
Spark ML estimators, so training runs on the executors. Evaluation holds
out the most recent orders: a model is trained on the past and judged on
the period after it, as it would be used.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import is_delivered, parse_time, present
from marketlens.operators.facts import (
    DELIVERED_AT,
    ESTIMATE,
    PURCHASE,
    distinct_items,
    distinct_orders,
    distinct_payments,
    product_categories,
    with_order_times,
)
from marketlens.operators.revenue import delivered_items, order_item_totals
from marketlens.operators.reviews import LOW_SCORE, order_scores
from marketlens.session import work_dir
from marketlens.sources.tables import Tables

OPEN_STATUSES = ("created", "approved", "invoiced", "processing", "shipped")


def order_features(t: Tables, complete: bool = True) -> DataFrame:
    """Per order, what is known at purchase: promise window, basket, lane and main category.

    Orders without items or a known customer are left out, or kept with
    nulls unless `complete`.

    The main item is the most expensive one (ties by product id), picked
    with an aggregate so no order is gathered row by row.
    """
    orders = with_order_times(distinct_orders(
        t, "customer_id", "order_status", PURCHASE, DELIVERED_AT, ESTIMATE))
    items = (distinct_items(t, "product_id", "seller_id", "price", "freight_value")
             .join(t.products.select("product_id", "product_weight_g"), "product_id", "left"))
    per_order = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("price").cast("double").alias("basket_price"),
        F.sum(F.coalesce("freight_value", F.lit(0))).cast("double").alias("basket_freight"),
        F.sum(F.coalesce("product_weight_g", F.lit(0))).cast("double").alias("basket_weight_g"),
        F.countDistinct("seller_id").alias("n_sellers"),
        F.min(F.struct((-F.col("price")).alias("p"), F.col("product_id").alias("product_id"),
                       F.col("seller_id").alias("seller_id"))).alias("main"))
    per_order = per_order.select("*", F.col("main.product_id").alias("main_product"),
                                 F.col("main.seller_id").alias("main_seller")).drop("main")
    cats = product_categories(t).withColumnRenamed("product_id", "main_product")
    sellers = t.merchants.select(F.col("seller_id").alias("main_seller"), "seller_state")
    how = "inner" if complete else "left"
    return (orders.join(per_order, "order_id", how)
            .join(t.shoppers.select("customer_id", "customer_state"), "customer_id", how)
            .join(sellers, "main_seller", "left")
            .join(cats, "main_product", "left")
            .withColumn("promise_days",
                        F.datediff(F.to_date("estimate_time"), F.to_date("purchase_time")).cast("double"))
            .withColumn("same_state", (F.col("seller_state") == F.col("customer_state")).cast("double"))
            .withColumn("purchase_month_of_year", F.month("purchase_time").cast("double"))
            .withColumn("purchase_weekday", F.weekday("purchase_time").cast("double"))
            .withColumn("freight_share", F.col("basket_freight") / F.greatest(F.col("basket_price"), F.lit(0.01)))
            .withColumn("product_category",
                        F.when(F.col("product_category") == "", "(blank)").otherwise(F.col("product_category")))
            .fillna({"seller_state": "unknown", "product_category": "unknown", "same_state": 0.0}))


CATEGORICAL = ("customer_state", "seller_state", "product_category")
NUMERIC = ("promise_days", "n_items", "n_sellers", "basket_price", "basket_freight", "basket_weight_g",
           "same_state", "purchase_month_of_year", "purchase_weekday", "freight_share")


def _feature_stages(numeric=NUMERIC, categorical=CATEGORICAL):
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in categorical]
    enc = OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical],
                        outputCols=[f"{c}_oh" for c in categorical], handleInvalid="keep")
    asm = VectorAssembler(inputCols=[*numeric, *[f"{c}_oh" for c in categorical]],
                          outputCol="features", handleInvalid="keep")
    return [*idx, enc, asm]


def _materialized(df: DataFrame) -> DataFrame:
    """Write the feature rows once to the shared checkpoint folder.

    Every pipeline stage, the training iterations and the evaluation then
    read these rows instead of recomputing the joins behind them.
    """
    work_dir(df.sparkSession)
    return df.checkpoint()


def _time_split(df: DataFrame, share: float = 0.8):
    """Train on purchases before the `share` quantile of purchase time, test on the rest."""
    key = F.unix_micros(F.col("purchase_time").cast("timestamp"))
    cut = df.select(key.alias("k")).approxQuantile("k", [share], 0.001)[0]
    return df.filter(key < cut), df.filter(key >= cut)


# --- late_delivery_classifier ----------------------------------------------

def late_delivery_classifier(t: Tables, train_share: float = 0.8) -> DataFrame:
    """Train a late-delivery model on eligible orders and score the open ones.

    Logistic regression over purchase-time features. A model of the earliest
    `train_share` of orders gives the held-out area under the ROC curve and
    the probability from which as many later orders are called late as are;
    one of all labelled orders then scores every open order (status created,
    approved, invoiced, processing or shipped).
    """
    feats = _materialized(order_features(t).filter(
        F.col("purchase_time").isNotNull() & F.col("promise_days").isNotNull()))
    eligible = (is_delivered() & present(PURCHASE) & present(DELIVERED_AT) & present(ESTIMATE))
    labelled = feats.filter(eligible).withColumn("label", F.col("is_late").cast("double"))
    train, test = _time_split(labelled, train_share)
    pipeline = Pipeline(stages=[*_feature_stages(), LogisticRegression(featuresCol="features", labelCol="label",
                                                                       maxIter=50, regParam=0.001)])
    prob = vector_to_array("probability")[1]
    judged = pipeline.fit(train).transform(test).withColumn("late_probability", prob)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(judged)
    late_share = judged.agg(F.avg("label")).first()[0] or 0.0
    threshold = judged.approxQuantile("late_probability", [1 - late_share], 0.001)[0]
    model = pipeline.fit(labelled)
    open_orders = feats.filter(F.lower("order_status").isin(*OPEN_STATUSES))
    scored = model.transform(open_orders)
    return scored.select(
        "order_id", F.lower("order_status").alias("order_status"), "customer_state", "seller_state",
        "product_category", "promise_days", prob.alias("late_probability"),
        (prob >= threshold).cast("int").alias("predicted_late"), F.lit(auc).alias("holdout_auc"))


# --- delivery_days_regressor -----------------------------------------------

def delivery_days_regressor(t: Tables) -> DataFrame:
    """Train a delivery-days model on lane, category, freight and promise window.

    Gradient-boosted trees on eligible orders with known days, trained on
    the earlier 80% of purchases. Returns the held-out orders with actual
    and predicted days, and the model's held-out mean absolute error beside
    that of always predicting the training mean.
    """
    feats = (order_features(t)
             .filter(is_delivered() & present(PURCHASE) & present(DELIVERED_AT) & present(ESTIMATE))
             .filter(F.col("delivery_days").isNotNull() & F.col("promise_days").isNotNull())
             .withColumn("label", F.col("delivery_days").cast("double")))
    feats = _materialized(feats)
    numeric = ("promise_days", "basket_freight", "basket_weight_g", "basket_price", "same_state", "n_items")
    train, test = _time_split(feats)
    model = Pipeline(stages=[*_feature_stages(numeric),
                             GBTRegressor(featuresCol="features", labelCol="label", maxIter=15, maxDepth=4, stepSize=0.2,
                                          seed=7)]).fit(train)
    pred = model.transform(test)
    mae = RegressionEvaluator(labelCol="label", metricName="mae").evaluate(pred)
    mean_days = train.agg(F.avg("label")).first()[0]
    base = pred.agg(F.avg(F.abs(F.col("label") - F.lit(mean_days)))).first()[0]
    return pred.select(
        "order_id", "seller_state", "customer_state", "product_category",
        F.col("basket_freight").alias("freight_value"), "promise_days",
        F.col("delivery_days").cast("int").alias("delivery_days"),
        F.col("prediction").alias("predicted_days"),
        F.lit(mae).alias("holdout_mae"), F.lit(base).alias("baseline_mae"))


# --- monthly_revenue_forecast ----------------------------------------------

def _month_no(month: F.Column) -> F.Column:
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1


def monthly_revenue_forecast(t: Tables, horizon: int = 3) -> DataFrame:
    """Forecast delivered revenue per customer state for the months after the data.

    Per state, a least-squares line through the monthly revenue of all
    complete months since the state's first sale; a month without sales
    counts as 0. The newest month is left out: its orders are mostly not
    delivered yet. Fitting uses the built-in regression
    aggregates, so each state reduces to a slope and an intercept.
    """
    items = delivered_items(t).filter(F.col("order_month").isNotNull())
    monthly = (items.join(t.shoppers.select("customer_id", "customer_state"), "customer_id")
               .groupBy("customer_state", "order_month")
               .agg(F.sum(F.col("price") + F.col("freight_value")).cast("double").alias("revenue"))
               .withColumn("m", _month_no(F.col("order_month"))))
    last = monthly.agg(F.max("m")).first()[0]
    if last is None:
        return t.spark.createDataFrame([], "customer_state string, order_month string, months_ahead int, "
                                           "forecast_revenue decimal(38,2), slope_per_month double, fit_months bigint")
    months = (monthly.groupBy("customer_state").agg(F.min("m").alias("first")).filter(F.col("first") < last)
              .select("customer_state", F.explode(F.sequence(F.col("first"), F.lit(last - 1))).alias("m")))
    fit = (months.join(monthly.select("customer_state", "m", "revenue"), ["customer_state", "m"], "left")
           .fillna(0.0, ["revenue"]))
    lines = fit.groupBy("customer_state").agg(
        F.regr_slope("revenue", "m").alias("slope"), F.regr_intercept("revenue", "m").alias("intercept"),
        F.avg("revenue").alias("mean"), F.count(F.lit(1)).alias("n"))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("months_ahead")
    future = lines.select("*", ahead).withColumn("fm", F.lit(last) + F.col("months_ahead"))
    value = F.coalesce(F.col("intercept") + F.col("slope") * F.col("fm"), F.col("mean"))
    label = F.format_string("%04d-%02d", (F.col("fm") / 12).cast("int"), F.col("fm") % 12 + 1)
    return (future.select(
        "customer_state", label.alias("order_month"), F.col("months_ahead").cast("int").alias("months_ahead"),
        F.round(F.greatest(value, F.lit(0.0)), 2).cast("decimal(38,2)").alias("forecast_revenue"),
        F.col("slope").alias("slope_per_month"), F.col("n").cast("long").alias("fit_months"))
        .orderBy("customer_state", "months_ahead"))


# --- customer_segments_kmeans ----------------------------------------------

def customer_segments_kmeans(t: Tables, k: int = 4, seed: int = 11) -> DataFrame:
    """Cluster persons by recency, frequency and spend with k-means.

    Features are log-scaled and standardised, then Spark's k-means (run on
    the executors, iteration by iteration) assigns each person a segment.
    Segments are numbered by mean spend, 0 the lowest.
    """
    orders = (distinct_orders(t, "customer_id", PURCHASE, where=is_delivered())
              .withColumn("purchase_time", parse_time(PURCHASE))
              .filter(F.col("purchase_time").isNotNull())
              .join(t.shoppers.select("customer_id", "customer_unique_id"), "customer_id")
              .join(order_item_totals(t).select("order_id", "revenue"), "order_id", "left"))
    latest = orders.agg(F.max(F.to_date("purchase_time"))).first()[0]
    per = (orders.groupBy("customer_unique_id")
           .agg(F.max(F.to_date("purchase_time")).alias("last"), F.count(F.lit(1)).alias("frequency"),
                F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("monetary"))
           .withColumn("recency_days", F.datediff(F.lit(latest), "last"))
           .withColumn("lr", F.log1p("recency_days")).withColumn("lf", F.log1p("frequency"))
           .withColumn("lm", F.log1p("monetary")))
    per = _materialized(per)
    pipe = Pipeline(stages=[VectorAssembler(inputCols=["lr", "lf", "lm"], outputCol="raw"),
                            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
                            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")])
    assigned = pipe.fit(per).transform(per)
    order_by_spend = (assigned.groupBy("cluster").agg(F.avg("monetary").alias("spend"))
                      .withColumn("segment", F.row_number().over(Window.orderBy("spend")) - 1))
    return (assigned.join(order_by_spend.select("cluster", "segment"), "cluster")
            .select("customer_unique_id", F.col("recency_days").cast("int").alias("recency_days"),
                    F.col("frequency").cast("long").alias("frequency"),
                    F.col("monetary").cast("decimal(38,2)").alias("monetary"),
                    F.col("segment").cast("int").alias("segment")))



# --- low_review_predictor --------------------------------------------------

SATISFACTION_NUMERIC = ("is_late", "delivery_days", "days_after_promise", "promise_days", "n_items", "n_sellers",
                        "basket_price", "basket_freight", "installments", "same_state")


def _satisfaction_rows(t: Tables, reviews: DataFrame) -> DataFrame:
    """Eligible orders with what is known on delivery; label is 1 for a low score, 0 for another, null without a score."""
    paid = distinct_payments(t, "payment_installments").groupBy("order_id").agg(F.max("payment_installments").alias("installments"))
    return (order_features(t, complete=False)
            .where(is_delivered() & present(PURCHASE) & present(DELIVERED_AT) & present(ESTIMATE))
            .withColumn("days_after_promise", F.datediff(F.to_date("delivery_time"), F.to_date("estimate_time")))
            .join(paid, "order_id", "left").join(order_scores(reviews), "order_id", "left")
            .select("order_id", F.coalesce("customer_state", F.lit("unknown")).alias("customer_state"), "product_category",
                    (F.col("review_score") <= LOW_SCORE).cast("double").alias("label"),
                    *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in SATISFACTION_NUMERIC]))


def _meet_shares(scored: DataFrame, labelled: DataFrame) -> DataFrame:
    """Move probabilities so that their mean equals the known share of low scores, late and other orders apart.

    Orders without a review can differ from those with one, which would
    shift the model's mean. Around the share, a group's probabilities keep
    their order, and as much of their spread as fits between 0 and 1.
    """
    shares = labelled.groupBy("is_late").agg(F.avg("label").alias("share"))
    groups = scored.groupBy("is_late").agg(F.avg("p").alias("mean"), F.min("p").alias("low"), F.max("p").alias("high"))
    # share + keep * (p - mean) stays between 0 and 1 for the lowest and the highest p.
    keep = F.least(F.lit(1.0), F.try_divide(F.col("share"), F.col("mean") - F.col("low")),
                   F.try_divide(1 - F.col("share"), F.col("high") - F.col("mean")))
    moved = groups.join(shares, "is_late").select("is_late", "share", "mean", keep.alias("keep"))
    p = F.coalesce(F.col("share") + F.col("keep") * (F.col("p") - F.col("mean")), F.col("p"))
    return scored.join(moved, "is_late", "left").withColumn("p", F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))


def low_review_predictor(t: Tables, reviews: DataFrame, out_root: str) -> DataFrame:
    """The probability that each eligible order without a score left an unhappy customer.

    Logistic regression over what is known on delivery. A fifth of the scored
    orders, by hash, judges a model of the others; its area under the ROC
    curve and mean log loss are written to out_root/quality. The model of all
    scored orders is saved to out_root/model and gives the probabilities.
    Without any scored order they are all 0.5 and nothing is written.
    """
    rows = _materialized(_satisfaction_rows(t, reviews))
    labelled, open_rows = rows.where("label is not null"), rows.where("label is null")
    late = F.col("is_late").cast("int").alias("is_late")
    if labelled.isEmpty():
        return open_rows.select("order_id", late, F.lit(0.5).alias("low_score_probability"))
    pipeline = Pipeline(stages=[*_feature_stages(SATISFACTION_NUMERIC, ("customer_state", "product_category")),
                                LogisticRegression(featuresCol="features", labelCol="label", maxIter=40, regParam=0.0005)])
    held_out = F.pmod(F.xxhash64("order_id"), F.lit(5)) == 0
    if not labelled.where(~held_out).isEmpty():
        judged = pipeline.fit(labelled.where(~held_out)).transform(labelled.where(held_out))
        right = F.abs(vector_to_array("probability")[1] + F.col("label") - 1)
        loss = judged.agg(F.count("*").alias("held_out_orders"), F.avg(-F.log(F.greatest(right, F.lit(1e-15)))).alias("log_loss"))
        auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(judged)
        loss.withColumn("auc", F.lit(auc)).write.mode("overwrite").parquet(f"{out_root}/quality")
    model = pipeline.fit(labelled)
    model.write().overwrite().save(f"{out_root}/model")
    scored = _materialized(model.transform(open_rows).select("order_id", "is_late", vector_to_array("probability")[1].alias("p")))
    return _meet_shares(scored, labelled).select("order_id", late, F.col("p").alias("low_score_probability"))
