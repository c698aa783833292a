"""Column helpers: encodings, file names, month labels and inventory formulas."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillsight.functions import document_file_name, month_number, percent_encode
from tillsight.operators import inventory as I


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def test_percent_encode(spark):
    assert one(spark, percent_encode(F.lit("Home & Kitchen business market"))) == \
        "Home%20%26%20Kitchen%20business%20market"
    assert one(spark, percent_encode(F.lit("Café a/b_c.d-e~f"))) == "Caf%C3%A9%20a/b_c.d-e~f"


def test_document_file_name(spark):
    assert one(spark, document_file_name(F.lit("STOCK INCREASE: Home & Kitchen — Action Required"))) == \
        "email_STOCK_INCREASE_Home__Kitchen__Action_Required.html"
    assert one(spark, document_file_name(F.lit("📊 Sales Report — Jan 05, 2025 | BULLISH"))) == \
        "email_Sales_Report__Jan_05_2025__BULLISH.html"


def test_month_labels(spark):
    for label, want in [(" may ", 5), ("MAY", 5), ("September", 9), ("sep", 9), ("Sept", None),
                        ("2024-01", None)]:
        assert one(spark, month_number(F.lit(label))) == want, label


def test_form_defaults(spark):
    items = spark.createDataFrame(
        [(1, 10000.0, 100.0, 2.0, 50000.0, 30.0, 50.0, 20.0, 5000.0),
         (2, 0.0, 100.0, 2.0, 100.0, 60.0, 50.0, None, 10.0)],
        "item_id long, annual_demand double, order_cost double, holding_cost double, "
        "fixed_cost double, unit_cost double, price double, buy_price double, volume double")
    eoq = {r.item_id: r for r in I.economic_order_quantity(items).collect()}
    assert eoq[1].valid and round(eoq[1].eoq, 6) == 1000 and round(eoq[1].orders_per_year, 6) == 10
    assert round(eoq[1].total_cost, 6) == 2000
    assert not eoq[2].valid and eoq[2].eoq is None
    be = {r.item_id: r for r in I.break_even(items).collect()}
    assert round(be[1].units, 6) == 2500 and round(be[1].revenue, 6) == 125000
    assert not be[2].valid
    mob_items = items.withColumn("fixed_cost", F.when(F.col("item_id") == 1, 20000.0)) \
        .withColumn("unit_cost", F.lit(15.0))
    mob = {r.item_id: r for r in I.make_or_buy(mob_items).collect()}
    assert (mob[1].make_cost, mob[1].buy_cost, mob[1].decision) == (95000.0, 100000.0, "MAKE")
    assert not mob[2].valid and mob[2].decision is None


def test_reorder_point_levels(spark):
    rows = [(i, 50.0, 8.0, 5.0, p) for i, p in enumerate([95.0, 85.0, 92.5, 97.0, 99.9])]
    rows.append((9, 50.0, 8.0, -1.0, 95.0))
    df = spark.createDataFrame(rows, "item_id long, daily_demand double, demand_std double, "
                                     "lead_days double, service_pct double")
    got = {r.item_id: r for r in I.reorder_point(df).collect()}
    assert abs(got[0].z - 1.645) < 1e-12
    assert round(got[0].safety_stock, 2) == 29.43 and round(got[0].reorder_point, 2) == 279.43
    assert [round(got[i].z, 6) for i in (1, 2, 3, 4)] == [1.28, 1.4625, 1.9875, 2.33]
    assert not got[9].valid and got[9].reorder_point is None
