"""The six stored tables and the seven analytics views in Spark's catalog, where every session finds them by name."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kartwise.plans.views import VIEW_NAMES
from kartwise.sinks.store import CREATED_AT, RESET_ORDER, TableStore
from kartwise.specs import DATASETS


def new_database_name() -> str:
    return f"kartwise_{uuid.uuid4().hex[:12]}"


class CatalogStore(TableStore):
    """Stored tables of the catalog's ``database``, whose files lie below ``root``.

    Rows get the time of their insertion as ``created_at`` unless they bring one. Loading, with its key guard, is that of
    ``TableStore``. Emptying a table points it to a new, empty folder and deletes nothing.
    """

    def __init__(self, spark: SparkSession, database: str, root: str):
        super().__init__(spark, root)
        self.database = database

    def name(self, table: str) -> str:
        """The table's or view's name with its database, quoted."""
        return f"`{self.database}`.`{table}`"

    def schema(self, name: str) -> T.StructType:
        fields = super().schema(name).fields
        return T.StructType([f for f in fields if f.name != CREATED_AT] + [T.StructField(CREATED_AT, T.TimestampNTZType())])

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.name(name))

    def create_tables(self, names: Sequence[str] | None = None) -> None:
        """Create the database and each table if absent; those that exist keep their columns and rows."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")
        for name in names or list(DATASETS):
            default = {CREATED_AT: " DEFAULT localtimestamp()"}
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}{default.get(f.name, '')}" for f in self.schema(name))
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(name)} ({columns}) USING parquet")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.name(name))

    def columns(self, name: str) -> list[str] | None:
        return self.read(name).columns if self.exists(name) else None

    def add_rows(self, name: str, batch: DataFrame) -> None:
        self.spark.sql(f"INSERT INTO {self.name(name)} BY NAME SELECT * FROM {{batch}}", batch=batch.drop(CREATED_AT))

    def reset(self, names: Sequence[str] | None = None) -> None:
        for name in [n for n in RESET_ORDER if names is None or n in names]:
            empty = f"{self.root}/{name}-{uuid.uuid4().hex[:8]}"
            self.spark.createDataFrame([], self.schema(name)).write.parquet(empty)
            self.spark.sql(f"ALTER TABLE {self.name(name)} SET LOCATION '{empty}'")

    def publish_views(self) -> None:
        """Create or replace the seven views, each after those that it reads."""
        for view in VIEW_NAMES:
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS {view_sql(view, self.name)}")


def _ratio(over: str, under: str) -> str:
    """A quotient of whole numbers to two decimals, halves away from zero; null for a divisor of zero."""
    n, d = f"CAST({over} AS DECIMAL(38, 0))", f"CAST({under} AS DECIMAL(38, 0))"
    return f"CASE WHEN {d} <> 0 THEN signum({n}) * signum({d}) * CAST((abs({n}) * 200 + abs({d})) DIV (abs({d}) * 2) AS DOUBLE) / 100D END"


def _micros(time: str) -> str:
    """Wall-clock microseconds since 1970, whatever the session's time zone."""
    day = f"datediff(to_date({time}), DATE '1970-01-01')"
    return f"(({day} * 24L + hour({time})) * 60 + minute({time})) * 60000000 + CAST(extract(SECOND FROM {time}) * 1000000 AS BIGINT)"


_VIEWS = {
    "vw_sales_summary": """
        SELECT to_date(order_date) AS order_date, count(order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
               CAST(sum(order_total) AS DECIMAL(28, 2)) AS total_sales, CAST(sum(order_total) AS DOUBLE) / nullif(count(order_total), 0) AS average_order_value
        FROM {orders} GROUP BY to_date(order_date)""",
    "vw_product_performance": """
        SELECT product_id, product_name, category, brand, quantity_sold, revenue, average_price
        FROM {products} JOIN (
            SELECT product_id, sum(quantity) AS quantity_sold, CAST(sum(quantity * unit_price) AS DECIMAL(38, 2)) AS revenue,
                   CAST(sum(unit_price) AS DOUBLE) / nullif(count(unit_price), 0) AS average_price
            FROM {order_items} GROUP BY product_id) USING (product_id)""",
    "vw_customer_summary": """
        SELECT customer_id, customer_name, customer_segment, area, coalesce(orders, 0L) AS total_orders, lifetime_value, average_order_value
        FROM {customers} LEFT JOIN (
            SELECT customer_id, count(*) AS orders, CAST(sum(order_total) AS DECIMAL(28, 2)) AS lifetime_value,
                   CAST(sum(order_total) AS DOUBLE) / nullif(count(order_total), 0) AS average_order_value
            FROM {orders} WHERE customer_id IS NOT NULL GROUP BY customer_id) USING (customer_id)""",
    "vw_delivery_performance": f"""
        SELECT order_id, customer_id, order_date, promised_delivery_time, actual_delivery_time, delivery_status, order_total,
               {_ratio(f'{_micros("actual_delivery_time")} - ({_micros("promised_delivery_time")})', "60000000")} AS delivery_delay_minutes,
               coalesce(actual_delivery_time > promised_delivery_time, false) AS is_late
        FROM {{orders}}""",
    "vw_marketing_performance": f"""
        SELECT campaign_id, campaign_name, date, channel, target_audience, impressions, clicks, conversions, spend, revenue_generated,
               {_ratio("revenue_generated * 100", "spend * 100")} AS calculated_roas
        FROM {{marketing}}""",
    "vw_feedback_analysis": """
        SELECT feedback_date, sentiment, feedback_category, count(*) AS feedback_count, avg(CAST(rating AS DOUBLE)) AS average_rating
        FROM {feedback} GROUP BY feedback_date, sentiment, feedback_category""",
    "vw_business_summary": f"""
        SELECT order_date, total_orders, unique_customers, total_sales, average_order_value, coalesce(spend, 0BD) AS marketing_spend,
               coalesce(revenue, 0BD) AS marketing_revenue, coalesce({_ratio("revenue * 100", "spend * 100")}, 0D) AS roas
        FROM {{vw_sales_summary}} LEFT JOIN (
            SELECT date, CAST(sum(spend) AS DECIMAL(28, 2)) AS spend, CAST(sum(revenue_generated) AS DECIMAL(28, 2)) AS revenue
            FROM {{marketing}} GROUP BY date) ON order_date = date""",
}


def view_sql(view: str, name) -> str:
    """A view's statement; ``name`` gives the full name of a table or view."""
    return _VIEWS[view].format_map({n: name(n) for n in (*DATASETS, *VIEW_NAMES)})
