"""Reports on customers and on the links between the marketplace tables.

Exactly repeated rows of a table count once. An order id that is left with
several different rows is ambiguous and takes part in no report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.context import run_folder
from strata.functions.columns import parse_decimal_10_4, utc_date
from strata.operators.quality import QualityError
from strata.plans.marketplace.jobs import read_export
from strata.plans.marketplace.schemas import SOURCES, apply_declared_schema
from strata.sinks.warehouse import Warehouse


def unambiguous_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """``order_id`` and ``columns`` of the orders that have one row once exact repeats are dropped."""
    row = F.struct(*[F.any_value(c).alias(c) for c in columns]).alias("row")
    return orders.distinct().groupBy("order_id").agg(F.count(F.lit(1)).alias("rows"), row).where("rows = 1").select("order_id", "row.*")


# ------------------------------------------------------------------ SQL over stored tables

def sql_over_tables(warehouse: Warehouse, views: dict[str, tuple[str, str]], query: str) -> DataFrame:
    """Answer any SQL query over stored tables, bound to view names of the caller's choice.

    ``views`` maps each name to a ``(layer, table)``. The names exist only while the
    query is analysed; a temporary view of the session with the same name is an error.
    """
    spark, bound = warehouse.spark, []
    try:
        for name, (layer, table) in views.items():
            warehouse.read(layer, table).createTempView(name)
            bound.append(name)
        return spark.sql(query)
    finally:
        for name in bound:
            spark.catalog.dropTempView(name)


#: Revenue per purchase month and customer state. The frames reach back by calendar month,
#: so a month without sales leaves the next one without a change.
REVENUE_TRENDS = """
WITH by_month AS (
  SELECT trunc(o.purchase_day, 'MONTH') AS month, c.customer_state,
         count(*) AS orders, CAST(sum(v.item_value) AS DECIMAL(20,4)) AS revenue
  FROM sales_orders o
  JOIN sales_values v ON o.order_id = v.order_id
  LEFT JOIN sales_customers c ON o.customer_id = c.customer_id
  GROUP BY 1, 2
), numbered AS (
  SELECT *, 12 * year(month) + month(month) AS nth FROM by_month
)
SELECT month, customer_state, orders, revenue,
       CAST(revenue - sum(revenue) OVER (PARTITION BY customer_state ORDER BY nth RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)
            AS DECIMAL(20,4)) AS change,
       CAST(sum(revenue) OVER (PARTITION BY customer_state ORDER BY nth) AS DECIMAL(20,4)) AS running_revenue
FROM numbered
"""


def store_sales(warehouse: Warehouse, orders: DataFrame, items: DataFrame, customers: DataFrame) -> None:
    """Store what the revenue report needs: dated orders, their item values and customer states."""
    dated = unambiguous_orders(orders, "customer_id", "order_purchase_timestamp").select(
        "order_id", "customer_id", utc_date("order_purchase_timestamp").alias("purchase_day")
    )
    values = items.distinct().groupBy("order_id").agg(F.sum(parse_decimal_10_4("price")).cast("decimal(20,4)").alias("item_value"))
    warehouse.overwrite(dated.where("purchase_day IS NOT NULL"), "silver", "sales_orders")
    warehouse.overwrite(values.where("item_value IS NOT NULL"), "silver", "sales_values")
    warehouse.overwrite(customers.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state")), "silver", "sales_customers")


def revenue_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per customer state, its change on the month before and its running total."""
    warehouse = Warehouse(spark, run_folder(spark, "marketplace-revenue-trends"))
    typed = [apply_declared_schema(read_export(spark, folder, s), s) for s in ("mkt_orders", "mkt_order_items", "mkt_customers")]
    store_sales(warehouse, *typed)
    tables = ("sales_orders", "sales_values", "sales_customers")
    warehouse.overwrite(sql_over_tables(warehouse, {t: ("silver", t) for t in tables}, REVENUE_TRENDS), "gold", "revenue_trends")
    return warehouse.read("gold", "revenue_trends")


# ------------------------------------------------------------------ cohorts

def cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """How many of the people who first bought in a month bought again in later months.

    Orders without a purchase time or a customer row are left out. A month in which
    nobody of the cohort bought has no row.
    """
    month = F.trunc(utc_date("order_purchase_timestamp"), "MONTH").alias("month")
    bought = unambiguous_orders(orders, "customer_id", "order_purchase_timestamp").where("order_purchase_timestamp IS NOT NULL")
    people = customers.select("customer_id", F.col("customer_unique_id").alias("person")).distinct()
    monthly = bought.select("customer_id", month).join(people, "customer_id").groupBy("person", "month").agg(F.count(F.lit(1)).alias("orders"))
    since = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("person")))
    months = 12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")
    found = since.groupBy("cohort", months.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("orders").alias("orders")
    )
    # everyone bought in the first month of their cohort
    sizes = found.where("months_since = 0").select("cohort", F.col("buyers").alias("cohort_size"))
    return found.join(sizes, "cohort").select(
        "cohort", "months_since", "cohort_size", "buyers", "orders", (F.lit(100.0) * F.col("buyers") / F.col("cohort_size")).alias("retention")
    )


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Customer retention by month of first purchase."""
    warehouse = Warehouse(spark, run_folder(spark, "marketplace-cohorts"))
    typed = [apply_declared_schema(read_export(spark, folder, s), s) for s in ("mkt_orders", "mkt_customers")]
    warehouse.overwrite(cohorts(*typed), "gold", "customer_cohorts")
    return warehouse.read("gold", "customer_cohorts")


# ------------------------------------------------------------------ links between tables

#: Each parent column with the child columns that refer to it.
LINKS: dict[tuple[str, str], tuple[tuple[str, str], ...]] = {
    ("mkt_orders", "order_id"): (("mkt_order_items", "order_id"), ("mkt_payments", "order_id"), ("mkt_reviews", "order_id")),
    ("mkt_customers", "customer_id"): (("mkt_orders", "customer_id"),),
    ("mkt_products", "product_id"): (("mkt_order_items", "product_id"),),
    ("mkt_sellers", "seller_id"): (("mkt_order_items", "seller_id"),),
    ("mkt_category_names", "product_category_name"): (("mkt_products", "product_category_name"),),
    ("mkt_geolocation", "geolocation_zip_code_prefix"): (
        ("mkt_customers", "customer_zip_code_prefix"), ("mkt_sellers", "seller_zip_code_prefix"),
    ),
}


def check_links(tables: dict[str, DataFrame], links: dict = LINKS) -> DataFrame:
    """One row per link: the child's rows, those without a value, and those whose value no parent row has.

    Rows are counted per value before values meet their parents, and all children of
    a parent column are compared with it at once. A link of an empty child has zeros.
    """
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for (parent, column), children in links.items():
        values = [
            tables[child].groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(child).alias("child_table"), F.lit(name).alias("child_column"), F.lit(parent).alias("parent_table"), "value", "n")
            for child, name in children
        ]
        used = values[0]
        for more in values[1:]:
            used = used.union(more)
        known = tables[parent].select(F.col(column).alias("value")).where("value IS NOT NULL").distinct().withColumn("known", F.lit(True))
        parts.append(used.join(known, "value", "left"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    keys = ["child_table", "child_column", "parent_table"]
    orphan = F.col("value").isNotNull() & F.col("known").isNull()
    counted = found.groupBy(*keys).agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.sum(F.when(orphan, F.col("n"))).alias("orphans"), F.count_if(orphan).alias("orphan_values"),
    )
    every = spark.createDataFrame([(c, n, p) for (p, _), children in links.items() for c, n in children], ", ".join(f"{k} string" for k in keys))
    return every.join(counted, keys, "left").na.fill(0)


def require_links(report: DataFrame, *names: str) -> None:
    """Fail when one of the links ``child_table.child_column`` has orphans."""
    name = F.concat_ws(".", "child_table", "child_column")
    broken = report.where(name.isin(*names) & (F.col("orphans") > 0)).select(name, "parent_table", "orphans").collect()
    if broken:
        raise QualityError("; ".join(f"{n} rows of {child} are not in {parent}" for child, parent, n in broken))


def reference_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose order, customer, product, seller, category or zip code is missing from its table."""
    return check_links({s: apply_declared_schema(read_export(spark, folder, s), s) for s in SOURCES})
