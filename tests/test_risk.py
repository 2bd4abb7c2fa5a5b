"""Late-delivery risk: held-out accuracy and the set of scored orders."""

from pyspark.sql import functions as F

from marketlens.operators import risk
from marketlens.plans import analysis_jobs as aj
from marketlens.sources import tables
from tests.compare import duckdb_rows


def _features(spark, location):
    return risk.order_risk_features(
        tables.read_shop_orders(spark, location),
        tables.read_order_items(spark, location),
        tables.read_products(spark, location),
        tables.read_order_payments(spark, location),
    )


def test_holdout_ranking_and_mean_risk(spark, data_root):
    scored = risk.holdout_scores(_features(spark, f"{data_root}/sf0.01")).persist()
    assert risk.holdout_auc(scored) >= 0.7
    # The mean risk is a late rate: within three percentage points of the actual one.
    mean_risk, late_rate = scored.agg(F.avg("late_risk"), F.avg("late")).first()
    scored.unpersist()
    assert abs(mean_risk - late_rate) <= 0.03


def test_scores_every_open_order_once(spark, data_root):
    location = f"{data_root}/sf0.01"
    rows = aj.late_delivery_risk_model(spark, location).collect()
    ids = [r.order_id for r in rows]
    assert len(ids) == len(set(ids))
    assert all(0.0 <= r.late_risk <= 1.0 for r in rows)
    assert {r.risk_band for r in rows} <= {"low", "medium", "high"}
    # Open orders: the current snapshot's status is still in progress.
    expected = duckdb_rows(
        """
        WITH ranked AS (
          SELECT order_id, lower(trim(order_status)) AS s,
            CASE lower(trim(order_status)) WHEN 'created' THEN 1 WHEN 'approved' THEN 2
              WHEN 'invoiced' THEN 3 WHEN 'processing' THEN 4 WHEN 'shipped' THEN 5
              WHEN 'unavailable' THEN 6 WHEN 'canceled' THEN 7 WHEN 'delivered' THEN 8
              ELSE 0 END AS r
          FROM shop_orders
        )
        SELECT order_id FROM ranked
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY r DESC) = 1
          AND s IN ('created', 'approved', 'invoiced', 'processing', 'shipped')
        """,
        location,
    )
    assert set(ids) == {r[0] for r in expected}
