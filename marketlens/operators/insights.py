"""Answers for marketing, assortment and logistics: a dashboard table, baskets, buyers, routes, words.

All count at true grain: the payments and reviews of an order multiply nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.money import TOTAL, half_up, money
from marketlens.functions.scores import parse_score
from marketlens.operators.cleaning import distinct_by
from marketlens.operators.model import LINE_COLUMNS, OrderModel

CUBE = ["month", "customer_state", "product_category_name"]
MEASURES = ["orders", "buyers", "item_lines", "revenue", "reviews", "score_sum"]
ITEM = [c for c in LINE_COLUMNS if c != "product_category_name"]


def _rows() -> Column:
    return F.count(F.lit(1))


def _subtotals(cells: DataFrame) -> DataFrame:
    """Each row once for every subset of the cube's dimensions; those left out are null, and ``grain`` tells which."""
    dims = [F.struct(*[F.when(F.lit(bool(grain >> i & 1)), F.col(c)).alias(c) for i, c in enumerate(CUBE)],
                     F.lit(grain).alias("grain")) for grain in range(2 ** len(CUBE))]
    return cells.select(F.explode(F.array(*dims)).alias("at"), *[c for c in cells.columns if c not in CUBE]).select(
        "at.*", *[c for c in cells.columns if c not in CUBE]
    )


def distinct_subtotals(entities: DataFrame, key: list[str], values: dict[str, Column]) -> DataFrame:
    """Sums of ``values`` over distinct entities, for every cell and subtotal of the cube.

    ``entities`` has the ``key`` columns and those of ``CUBE``, a row for each cell that an entity
    belongs to.  Nearly all belong to one cell.  They are summed per cell first, and subtotals
    are made from the few sums.  Only entities in several cells are followed into every subtotal,
    where each still counts once.  Nothing but sums is shuffled for the first kind if
    ``entities`` is dealt by a column of the key.
    """
    cells = F.count("*").over(Window.partitionBy(*key)).alias("cells")
    entities = entities.select(*key, *CUBE).distinct().select("*", cells)
    single = entities.where("cells = 1").drop("cells")
    several = entities.where("cells > 1").drop("cells")
    sums = [v.alias(name) for name, v in values.items()]
    per_cell = _subtotals(single.groupBy(*CUBE).agg(*sums))
    in_several = _subtotals(several).distinct().groupBy(*CUBE, "grain").agg(*sums)
    return per_cell.unionByName(in_several)


def sales_dashboard_cube(model: OrderModel, customers: DataFrame) -> DataFrame:
    """Orders, buyers, lines, revenue and mean score by month, state and category, with all subtotals.

    A dimension that is null in a row is summed over; the row with three nulls is the grand total.
    Every measure counts a thing once in a row, so a subtotal may be less than the sum of its parts.
    ``customers`` is the raw customers table; an order belongs to every person and state listed
    for its account.
    """
    persons = distinct_by(customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id")
    month = F.trunc("order_purchase_timestamp", "month").cast("date").alias("month")
    placed = model.delivered_orders.select("order_id", "customer_id", month).join(persons, "customer_id")
    placed = distinct_by(placed.select("order_id", "month", "customer_unique_id", "customer_state"), "order_id")
    lines = model.weighted_lines.select(*LINE_COLUMNS)
    sold = lines.select("order_id", "product_category_name").distinct().join(placed, "order_id")
    cells = sold.select("order_id", *CUBE).distinct()

    parts = [
        distinct_subtotals(cells, ["order_id"], {"orders": _rows()}),
        distinct_subtotals(sold.repartition("customer_unique_id"), ["customer_unique_id"], {"buyers": _rows()}),
        distinct_subtotals(
            lines.join(placed.select("order_id", "month", "customer_state").distinct(), "order_id"), ITEM,
            {"item_lines": _rows(), "revenue": F.sum(money("price")).cast(TOTAL)},
        ),
        distinct_subtotals(
            model.clean.reviews.join(cells, "order_id"), model.clean.reviews.columns,
            {"reviews": _rows(), "score_sum": F.sum("review_score")},
        ),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    totals = stacked.groupBy(*CUBE, "grain").agg(*[F.sum(m).alias(m) for m in MEASURES])
    return totals.select(
        *CUBE, "orders", "buyers", "item_lines", half_up("revenue", 2).alias("revenue"),
        (F.col("score_sum") / F.col("reviews")).alias("average_review_score"),
    )


def products_bought_together(model: OrderModel, block: int = 1000) -> DataFrame:
    """Pairs of products that share an order: how many, and how much more often than chance.

    An order with more than ``block`` products is cut into parts of that size; each part meets
    the whole order in a task of its own.
    """
    baskets = model.weighted_lines.select("order_id", "product_id").distinct()
    alone = baskets.groupBy("product_id").agg(_rows().alias("orders"))
    parts = F.ceil(_rows() / block).cast("int").alias("parts")
    sizes = baskets.groupBy("order_id").agg(_rows().alias("products"), parts)
    several = baskets.join(sizes.where("products > 1"), "order_id")
    part = F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int").alias("part")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    left = several.select("order_id", F.col("product_id").alias("product_a"), part)
    right = several.select("order_id", F.col("product_id").alias("product_b"), every)
    pairs = left.join(right, ["order_id", "part"]).where("product_a < product_b")
    counted = pairs.groupBy("product_a", "product_b").agg(_rows().alias("orders_together"))
    orders = sizes.agg(_rows().alias("n"))  # one row
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        counted.join(alone.toDF("product_a", "orders_a"), "product_a")
        .join(alone.toDF("product_b", "orders_b"), "product_b")
        .withColumn("n", F.lit(orders.first()[0]))
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                (F.col("orders_together").cast("double") * F.col("n") / chance).alias("lift"))
    )


def sums_below(amounts: DataFrame, span: int = 10_000) -> DataFrame:
    """(value, below): for each value, the sum of ``amount`` over all lower values.

    ``amounts`` has long columns value and amount, and repeats no value.  Sums run first over
    spans of values, of which there are few, then inside each span: nothing is sorted as a whole.
    """
    amounts = amounts.withColumn("span", F.floor(F.col("value") / span))
    before = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("span").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda window: F.coalesce(F.sum("amount").over(window), F.lit(0))
    spans = amounts.groupBy("span").agg(F.sum("amount").alias("amount")).select("span", total(before).alias("earlier"))
    return amounts.join(spans, "span").select("value", (F.col("earlier") + total(inside)).alias("below"))


def score_limits(values: DataFrame, groups: int = 5, span: int = 10_000) -> list[int]:
    """Smallest value of each score above 1, where higher values are better.

    A value scores 1 + the whole part of ``groups`` × (rows with lower values) ÷ (all rows).
    ``values`` has one long column.  A score that no value gets has the limit of the next.
    """
    (name,) = values.columns
    total = values.count()
    ranked = sums_below(values.groupBy(F.col(name).alias("value")).agg(_rows().alias("amount")), span)
    scored = ranked.select("value", F.floor(groups * F.col("below") / F.lit(max(total, 1))).alias("above"))
    found = {r["above"]: r["least"] for r in scored.groupBy("above").agg(F.min("value").alias("least")).collect()}
    return [min(v for a, v in found.items() if a >= k) for k in range(1, groups) if any(a >= k for a in found)]


def _score(value: str, limits: list[int]) -> Column:
    return reduce(lambda score, limit: score + (F.col(value) >= limit).cast("int"), limits, F.lit(1))


def customer_rfm_scores(model: OrderModel, customers: DataFrame) -> DataFrame:
    """Per person: days since the last order, orders and revenue, each scored from 1 to 5 (best).

    Scores go by the share of persons with a worse value, so equal values score the same.
    """
    persons = customers.select("customer_id", "customer_unique_id").dropna().distinct()
    orders = model.rollup_exact.groupBy("order_id", "customer_id").agg(F.max("order_date").alias("day"))
    owned = orders.join(persons, "customer_id").groupBy("customer_unique_id", "order_id").agg(F.max("day").alias("day"))
    stats = owned.join(model.order_revenue, "order_id", "left").groupBy("customer_unique_id").agg(
        F.max("day").alias("day"),
        _rows().alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(TOTAL).alias("revenue"),
    )
    stats = stats.withColumns({"cents": (F.col("revenue") * 100).cast("long"), "days": F.unix_date("day").cast("long")})
    stats = stats.persist()
    latest = stats.agg(F.max("day")).first()[0]
    limits = {c: score_limits(stats.select(c)) for c in ("days", "orders", "cents")}
    return stats.select(
        "customer_unique_id",
        F.datediff(F.lit(latest), "day").alias("recency_days"),
        "orders",
        half_up("revenue", 2).alias("revenue"),
        _score("days", limits["days"]).alias("recency_score"),
        _score("orders", limits["orders"]).alias("frequency_score"),
        _score("cents", limits["cents"]).alias("monetary_score"),
    )


def product_abc_classes(model: OrderModel) -> DataFrame:
    """Products by revenue: A until 80 % of the total is reached, B until 95 %, and C for the long tail.

    A product's class goes by the revenue of all products that earn more, so equal ones share it.
    """
    products = model.grain_lines.groupBy("product_id").agg((F.sum(money("price")) * 100).cast("long").alias("cents"))
    # Higher revenue has to come first, hence the sign.
    earned = products.groupBy((-F.col("cents")).alias("value")).agg(F.sum("cents").alias("amount"))
    above = sums_below(earned).select((-F.col("value")).alias("cents"), F.col("below").alias("above"))
    total = F.lit(earned.agg(F.sum("amount")).first()[0])
    under = lambda percent: F.col("above").cast("decimal(38,0)") * 100 < total.cast("decimal(38,0)") * percent
    return products.join(above, "cents").select(
        "product_id",
        (F.col("cents") / 100).alias("revenue"),
        (F.col("above") / 100).alias("revenue_above"),
        F.when(under(80), "A").when(under(95), "B").otherwise("C").alias("abc_class"),
    )


def seller_state_flows(model: OrderModel, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller state and customer state: delivered item lines and mean days to delivery.

    Sellers and accounts listed in several states count on each route, unlisted sellers on none.
    An order counts once on a route, however many lines it has there.
    """
    origins = sellers.select("seller_id", "seller_state").dropna().distinct()
    targets = customers.select("customer_id", "customer_state").distinct()
    deliveries = model.delivered_orders.select("order_id", "customer_id", "delivery_time").join(targets, "customer_id")
    deliveries = deliveries.select("order_id", "customer_state", "delivery_time").distinct()
    lines = model.weighted_lines.select(*ITEM).distinct()
    # Lines are added up per order and origin before they meet the order's deliveries.
    sent = lines.groupBy("order_id", "seller_id").agg(_rows().alias("lines")).join(origins, "seller_id")
    sent = sent.groupBy("order_id", "seller_state").agg(F.sum("lines").alias("lines"))
    routes = sent.join(deliveries, "order_id").groupBy("seller_state", "customer_state", "order_id").agg(
        F.max("lines").alias("lines"), F.sum("delivery_time").alias("seconds"), _rows().alias("deliveries")
    )
    return routes.groupBy("seller_state", "customer_state").agg(
        F.sum("lines").alias("item_lines"),
        (F.sum("seconds") / F.sum("deliveries") / 86400).alias("avg_delivery_days"),
    )


def review_terms(reviews: DataFrame) -> DataFrame:
    """Per word of the review comments: reviews that use it and their mean score.

    ``reviews`` is the raw table.  A word is an unbroken run of letters and combining marks, in
    lower case.  A clean review has the comments of all its raw rows and counts once for a word.
    """
    comments = F.lower(F.concat_ws("\n", "review_comment_title", "review_comment_message"))
    scored = reviews.select(
        "order_id", "review_id", parse_score("review_score").alias("review_score"), comments.alias("comments")
    ).dropna().distinct()
    found = F.array_distinct(F.regexp_extract_all("comments", F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))
    used = scored.select("order_id", "review_id", "review_score", F.explode(found).alias("term")).distinct()
    return used.groupBy("term").agg(_rows().alias("reviews"), F.avg("review_score").alias("average_score"))
