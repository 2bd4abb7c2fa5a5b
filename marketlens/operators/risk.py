"""Late-delivery risk: learn from delivered orders, score the open ones.

An order is late when it reaches the customer after the end of its estimated
delivery day.  Features are those known while an order is still open: the
promised lead time, how long approval took, when it was bought, what and how
much it holds (items, sellers, price, freight, weight, volume), the sellers'
hand-over deadlines and how it was paid.  Every feature is a Spark join or
aggregation per order; the model is a Spark ML pipeline (median imputation,
scaling, logistic regression), trained with distributed
L-BFGS, so training and scoring grow with the cluster.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.time import seconds_between
from marketlens.operators.cleaning import clean_table
from marketlens.operators.snapshots import latest_snapshots

OPEN_STATUSES = ("created", "approved", "invoiced", "processing", "shipped")

FEATURES = [
    "lead_days",
    "approval_hours",
    "purchase_month",
    "purchase_weekday",
    "items",
    "sellers",
    "order_price",
    "order_freight",
    "freight_share",
    "weight_kg",
    "volume_l",
    "limit_days",
    "payments",
    "installments",
    "voucher",
]


def _status(df: DataFrame):
    return F.lower(F.trim(F.col("order_status")))


def order_risk_features(
    orders: DataFrame, items: DataFrame, products: DataFrame, payments: DataFrame
) -> DataFrame:
    """One row per order (current snapshot) with the model's features and label.

    ``late`` is 1.0/0.0 for delivered orders with both dates, null otherwise.
    """
    current = latest_snapshots(orders)
    lines = clean_table(items, "order_items")
    sizes = products.groupBy("product_id").agg(
        F.max("product_weight_g").alias("weight_g"),
        F.max(
            F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")
        ).alias("volume_cm3"),
    )
    per_order_items = lines.join(sizes, "product_id", "left").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("seller_id").alias("sellers"),
        F.sum("price").alias("order_price"),
        F.sum("freight_value").alias("order_freight"),
        (F.sum("weight_g") / 1000).alias("weight_kg"),
        (F.sum("volume_cm3") / 1000).alias("volume_l"),
        F.max("shipping_limit_date").alias("latest_limit"),
    )
    pays = clean_table(payments, "order_payments")
    installments = payments.groupBy("order_id").agg(
        F.max("payment_installments").alias("installments")
    )
    per_order_pay = pays.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.max((F.col("payment_type") == "voucher").cast("int")).alias("voucher"),
    ).join(installments, "order_id", "left")
    day = 86400.0
    delivered = _status(current) == "delivered"
    known = F.col("order_delivered_customer_date").isNotNull() & F.col(
        "order_estimated_delivery_date"
    ).isNotNull()
    late = F.col("order_delivered_customer_date") > F.col(
        "order_estimated_delivery_date"
    ) + F.expr("INTERVAL 1 DAY")
    return (
        current.join(per_order_items, "order_id", "left")
        .join(per_order_pay, "order_id", "left")
        .select(
            "order_id",
            "order_status",
            "order_purchase_timestamp",
            (seconds_between("order_estimated_delivery_date", "order_purchase_timestamp") / day)
            .cast("double").alias("lead_days"),
            (seconds_between("order_approved_at", "order_purchase_timestamp") / 3600.0)
            .cast("double").alias("approval_hours"),
            F.month("order_purchase_timestamp").cast("double").alias("purchase_month"),
            F.dayofweek("order_purchase_timestamp").cast("double").alias("purchase_weekday"),
            F.col("items").cast("double"),
            F.col("sellers").cast("double"),
            F.col("order_price").cast("double"),
            F.col("order_freight").cast("double"),
            (F.col("order_freight") / F.nullif(F.col("order_price") + F.col("order_freight"), F.lit(0.0)))
            .alias("freight_share"),
            F.col("weight_kg").cast("double"),
            F.col("volume_l").cast("double"),
            (seconds_between("latest_limit", "order_purchase_timestamp") / day)
            .cast("double").alias("limit_days"),
            F.col("payments").cast("double"),
            F.col("installments").cast("double"),
            F.col("voucher").cast("double"),
            F.when(delivered & known, late.cast("double")).alias("late"),
        )
    )


def _pipeline() -> Pipeline:
    imputed = [f"{c}_i" for c in FEATURES]
    return Pipeline(
        stages=[
            Imputer(inputCols=FEATURES, outputCols=imputed, strategy="median"),
            VectorAssembler(inputCols=imputed, outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(
                featuresCol="features",
                labelCol="late",
                maxIter=50,
                regParam=0.01,
            ),
        ]
    )


def train_late_delivery_model(features: DataFrame) -> PipelineModel:
    """Fit the pipeline on delivered orders with a known outcome."""
    training = features.where(F.col("late").isNotNull())
    # Fitting makes several passes (medians, scaling, optimiser iterations);
    # keep the training rows for the duration of the fit only.
    training.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _pipeline().fit(training)
    finally:
        training.unpersist()


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Probability of a late delivery for each row of ``features``."""
    scored = model.transform(features)
    return scored.withColumn("late_risk", vector_to_array("probability")[1])


def score_open_orders(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Open orders (not yet delivered, canceled or unavailable) with their risk.

    The bands compare the risk with the late rate of delivered orders: ``high``
    from twice that rate, ``medium`` from the rate itself.
    """
    usual = features.agg(F.avg("late")).first()[0] or 0.0
    open_orders = features.where(_status(features).isin(*OPEN_STATUSES))
    return score(model, open_orders).select(
        "order_id",
        "order_status",
        "order_purchase_timestamp",
        "late_risk",
        F.when(F.col("late_risk") >= 2 * usual, "high")
        .when(F.col("late_risk") >= usual, "medium")
        .otherwise("low")
        .alias("risk_band"),
    )


def holdout_scores(features: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """The latest purchases with known outcome, scored by a model of the earlier ones.

    The split point is an approximate quantile of purchase time.
    """
    labelled = features.where(F.col("late").isNotNull()).withColumn(
        "t", F.unix_micros(F.col("order_purchase_timestamp").cast("timestamp"))
    )
    cut = labelled.approxQuantile("t", [train_fraction], 0.001)[0]
    model = train_late_delivery_model(labelled.where(F.col("t") <= cut))
    return score(model, labelled.where(F.col("t") > cut))


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of scored orders with a known outcome."""
    evaluator = BinaryClassificationEvaluator(
        labelCol="late", rawPredictionCol="rawPrediction", metricName="areaUnderROC"
    )
    return evaluator.evaluate(scored)
