"""The order model shared by all marts.

Business definitions (kept as the marts have always reported them):

* **enriched rows** — every kept order row × item line × product category ×
  payment × review of the same order, with four time features;
* **delivered rows** — enriched rows whose status is exactly ``delivered``;
* **rollup rows** — delivered rows grouped by order row, review score and
  payment, carrying the order's price and freight totals and latest shipping
  limit.

The delivered rows multiply each item by the order's payments and reviews.
Materialising that product is what the ``enriched``/``delivered`` outputs are
for, but the marts do not need it: every delivered-row aggregate is a weighted
aggregate over item lines, with per-order weights

* ``m`` — delivered order rows of the order (almost always 1),
* ``p`` — clean payments, ``r`` — clean reviews, ``s`` — sum of review scores,
* ``d`` — summed delivery seconds over the delivered order rows,

so a line stands for ``m·p·r`` delivered rows, contributes ``m·p·s`` to their
score sum and ``p·r·d`` to their delivery-time sum.  Likewise a rollup row
equals an order row joined to its item totals, one payment and one review
score with its review count ``n``; the row's totals are ``n`` times the
order's item totals.  This keeps shuffles proportional to the input instead of
to the join fan-out, which an order with many items, payments and reviews would
otherwise blow up.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.money import TOTAL, money
from marketlens.operators.cleaning import CleanTables, clean_all, distinct_by
from marketlens.operators.features import add_order_features
from marketlens.operators.joins import (
    join_customers_orders,
    join_order_items,
    join_payments,
    join_reviews,
)
from marketlens.session import ensure_checkpoint_dir
from marketlens.sources.tables import RawTables

DELIVERED = "delivered"

ORDER_KEYS = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_date",
    "shipping_time",
    "delivery_time",
    "approval_time",
]
ROLLUP_KEYS = ORDER_KEYS + ["review_score", "payment_type", "payment_value"]
ROLLUP_COLUMNS = ROLLUP_KEYS + ["total_order_price", "total_fre_value", "shipping_limit_date"]
LINE_COLUMNS = [
    "order_id",
    "order_item_id",
    "product_id",
    "price",
    "seller_id",
    "freight_value",
    "shipping_limit_date",
    "product_category_name",
]


def filter_delivered(df: DataFrame) -> DataFrame:
    """Rows whose status is exactly ``delivered`` (case and spaces matter)."""
    return df.where(F.col("order_status") == F.lit(DELIVERED))


DIMENSIONS = ("product_id", "product_category_name", "seller_id")
TOTAL_COLUMNS = ["rows", "price_sum", "freight_sum", "score_sum", "delivery_sum"]


def delivered_totals(weighted_lines: DataFrame, keys=DIMENSIONS) -> DataFrame:
    """Delivered-row totals per value of each dimension in ``keys``.

    Returns ``(dimension, key, rows, price_sum, freight_sum, score_sum,
    delivery_sum)``: delivered rows, exact price and freight sums over them,
    and their review-score and delivery-second sums.  Several dimensions come
    from one grouping-sets aggregation: the lines are scanned once and
    partially aggregated per dimension before a single shuffle.
    """
    sums = [
        F.sum("rows").alias("rows"),
        F.sum(F.col("price_m") * F.col("rows")).cast(TOTAL).alias("price_sum"),
        F.sum(F.col("freight_m") * F.col("rows")).cast(TOTAL).alias("freight_sum"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("delivery_sum").alias("delivery_sum"),
    ]
    keys = list(keys)
    if len(keys) == 1:
        return weighted_lines.groupBy(keys[0]).agg(*sums).select(
            F.lit(keys[0]).alias("dimension"), F.col(keys[0]).alias("key"), *TOTAL_COLUMNS
        )
    grouped = weighted_lines.groupingSets([[k] for k in keys], *keys).agg(
        *sums, *[F.grouping(k).alias(f"_g_{k}") for k in keys]
    )
    dimension = F.lit(None).cast("string")
    for k in reversed(keys):
        dimension = F.when(F.col(f"_g_{k}") == 0, F.lit(k)).otherwise(dimension)
    return grouped.select(
        dimension.alias("dimension"), F.coalesce(*[F.col(k) for k in keys]).alias("key"), *TOTAL_COLUMNS
    )


class OrderModel:
    """Cleaned inputs and the derived tables, each built once per model.

    Attributes are lazy DataFrames; the same attribute always returns the same
    plan object, so persisting it serves every mart built from it.
    """

    def __init__(self, clean: CleanTables):
        self.clean = clean

    @classmethod
    def from_raw(cls, raw: RawTables) -> "OrderModel":
        return cls(clean_all(raw))

    def keep_shared(self, durable: bool = False) -> Callable[[], None]:
        """Keep the shared tables for a run of several marts; returns a release.

        By default every shared table is persisted (memory, spilling to disk):
        a lost executor's blocks are recomputed from lineage.  With ``durable``
        the two large tables — weighted lines, then rollup rows built from them
        — are checkpointed to ``spark.checkpoint.dir`` instead, which cuts
        their lineage, so a lost executor costs a re-read rather than a re-run
        of the cleaning and joins.
        """
        if not durable:
            kept = self.shared_tables()
            for df in kept:
                df.persist(StorageLevel.MEMORY_AND_DISK)
        else:
            kept = [self.delivered_orders, self.clean.payments, self.clean.reviews]
            for df in kept:
                df.persist(StorageLevel.MEMORY_AND_DISK)
            ensure_checkpoint_dir(self.delivered_orders.sparkSession)
            for name in ("item_totals", "rollup_exact", "rollup", "delivered_totals"):
                self.__dict__.pop(name, None)
            self.__dict__["weighted_lines"] = self.weighted_lines.checkpoint(eager=True)
            self.__dict__["rollup_exact"] = self.rollup_exact.checkpoint(eager=True)
            kept.append(self.delivered_totals.persist(StorageLevel.MEMORY_AND_DISK))

        def release() -> None:
            for df in kept:
                df.unpersist()

        return release

    def shared_tables(self) -> list[DataFrame]:
        """Tables worth persisting when several marts are built from this model.

        With these kept, every input is scanned and cleaned once (items inside
        the weighted lines), and the product, category and seller marts read a
        small table of totals instead of re-aggregating the lines each.
        """
        return [
            self.delivered_orders,
            self.clean.payments,
            self.clean.reviews,
            self.weighted_lines,
            self.rollup_exact,
            self.delivered_totals,
        ]

    # -- the join chain, row for row -------------------------------------------------
    @cached_property
    def kept_orders(self) -> DataFrame:
        """Clean order rows of known customers."""
        return distinct_by(join_customers_orders(self.clean.customers, self.clean.order_rows), "order_id")

    @cached_property
    def order_lines(self) -> DataFrame:
        return join_order_items(self.kept_orders, self.clean.items)

    @cached_property
    def categorised_lines(self) -> DataFrame:
        """Order rows × item lines × category of the line's product.

        The same rows as joining the categories onto :attr:`order_lines`, but
        items meet products first (:attr:`lines`), so orders, lines, payments
        and reviews all join on one ``order_id`` partitioning instead of
        shuffling the joined rows by product and back.
        """
        cols = self.order_lines.columns + ["product_category_name"]
        return self.kept_orders.join(self.lines, "order_id", "inner").select(*cols)

    @cached_property
    def paid_lines(self) -> DataFrame:
        return join_payments(self.categorised_lines, self.clean.payments)

    @cached_property
    def reviewed_lines(self) -> DataFrame:
        return join_reviews(self.paid_lines, self.clean.reviews)

    @cached_property
    def enriched(self) -> DataFrame:
        """Every order row × line × category × payment × review, with features."""
        return add_order_features(self.reviewed_lines)

    @cached_property
    def delivered(self) -> DataFrame:
        return filter_delivered(self.enriched)

    # -- weighted form used by the marts -------------------------------------------------
    @cached_property
    def delivered_orders(self) -> DataFrame:
        """Kept order rows with status ``delivered``, with the four features."""
        return add_order_features(filter_delivered(self.kept_orders))

    @cached_property
    def lines(self) -> DataFrame:
        """Clean item lines × clean category of their product."""
        return self.clean.items.join(self.clean.products, "product_id", "inner").select(
            *LINE_COLUMNS
        )

    @cached_property
    def order_weights(self) -> DataFrame:
        """Per delivered order with payments and reviews: ``m, d, p, r, s``.

        Three aggregations grouped by ``order_id`` joined on ``order_id``: their
        outputs share one hash partitioning, so the joins add no shuffle.
        """
        orders = self.delivered_orders.groupBy("order_id").agg(
            F.count(F.lit(1)).alias("m"),
            F.sum("delivery_time").alias("d"),
        )
        payments = self.clean.payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("p"))
        reviews = self.clean.reviews.groupBy("order_id").agg(
            F.count(F.lit(1)).alias("r"),
            F.sum("review_score").alias("s"),
        )
        return orders.join(payments, "order_id").join(reviews, "order_id")

    @cached_property
    def weighted_lines(self) -> DataFrame:
        """Lines of delivered orders with the delivered rows they stand for.

        ``rows`` = delivered rows of the line, ``score_sum`` and
        ``delivery_sum`` = sums of review score and delivery seconds over them,
        ``price_m``/``freight_m`` = exact two-decimal amounts.
        """
        w = self.order_weights
        return self.lines.join(w, "order_id", "inner").select(
            *LINE_COLUMNS,
            money("price").alias("price_m"),
            money("freight_value").alias("freight_m"),
            (F.col("m") * F.col("p") * F.col("r")).alias("rows"),
            (F.col("m") * F.col("p") * F.col("s")).alias("score_sum"),
            (F.col("p") * F.col("r") * F.col("d")).alias("delivery_sum"),
        )

    @cached_property
    def delivered_totals(self) -> DataFrame:
        """Delivered-row totals per product, category and seller (one aggregation)."""
        return delivered_totals(self.weighted_lines)

    @cached_property
    def item_totals(self) -> DataFrame:
        """Per delivered order: exact price and freight over its lines, latest limit.

        Aggregated from the weighted lines (already partitioned by order), so
        the item table is cleaned and joined once for all marts.
        """
        return self.weighted_lines.groupBy("order_id").agg(
            F.sum("price_m").cast(TOTAL).alias("order_price"),
            F.sum("freight_m").cast(TOTAL).alias("order_freight"),
            F.max("shipping_limit_date").alias("shipping_limit_date"),
        )

    @cached_property
    def rollup_exact(self) -> DataFrame:
        """Rollup rows with exact ``decimal`` totals (see :meth:`rollup`)."""
        score_counts = self.clean.reviews.groupBy("order_id", "review_score").agg(
            F.count(F.lit(1)).alias("n")
        )
        joined = (
            self.delivered_orders.join(self.item_totals, "order_id")
            .join(self.clean.payments, "order_id")
            .join(score_counts, "order_id")
        )
        return joined.select(
            *ROLLUP_KEYS,
            (F.col("order_price") * F.col("n")).cast(TOTAL).alias("total_order_price"),
            (F.col("order_freight") * F.col("n")).cast(TOTAL).alias("total_fre_value"),
            "shipping_limit_date",
        )

    @cached_property
    def rollup(self) -> DataFrame:
        """One row per delivered order row, review score and payment.

        Totals are rounded half up to 3 places from the exact sums and returned
        as doubles.  Two reviews with equal scores double the totals; an order
        with several scores or payments gives several rows, each with its full
        price.
        """
        return self.rollup_exact.select(
            *ROLLUP_KEYS,
            F.round("total_order_price", 3).cast("double").alias("total_order_price"),
            F.round("total_fre_value", 3).cast("double").alias("total_fre_value"),
            "shipping_limit_date",
        )

    # -- true grain: each order, line and review counted once ----------------------------
    @cached_property
    def rollup_orders(self) -> DataFrame:
        """Distinct ``order_id`` of the rollup rows ("kept orders")."""
        return self.rollup_exact.select("order_id").distinct()

    @cached_property
    def grain_lines(self) -> DataFrame:
        """Clean item lines of kept orders whose product has a clean row, each once.

        A semi join on the product keeps a line once even when its product has
        two clean categories.
        """
        products = self.clean.products.select("product_id")
        return self.clean.items.join(products, "product_id", "left_semi").join(
            self.rollup_orders, "order_id", "left_semi"
        )

    @cached_property
    def review_stats(self) -> DataFrame:
        """Per order: number and score sum of its distinct clean reviews."""
        return self.clean.reviews.groupBy("order_id").agg(
            F.count(F.lit(1)).alias("reviews"),
            F.sum("review_score").alias("score_sum"),
        )

    @cached_property
    def order_revenue(self) -> DataFrame:
        """Per kept order: exact price total and number of its grain lines."""
        return self.grain_lines.groupBy("order_id").agg(
            F.sum(money("price")).cast(TOTAL).alias("revenue"),
            F.count(F.lit(1)).alias("lines"),
        )
