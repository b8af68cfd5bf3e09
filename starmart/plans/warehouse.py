"""Publish the star schema under names, and answer the standing reports from it.

Tables are written first and named afterwards: a name is a view of one committed
version, so replacing it is a single step and readers never miss a table. The
reports read the named tables alone. Each is stored under its own name, in its order.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import reports
from starmart.operators.star import Star, covered_days
from starmart.plans.star_build import build_star
from starmart.sinks.tables import TableStore

STAR_TABLES = ("dim_customers", "dim_sellers", "dim_products", "dim_date", "fact_orders")
REPORT_SCHEMA = "report string, rows bigint, columns array<string>, revenue decimal(28,2)"


class Warehouse:
    """The tables under ``root`` by name. Names live in ``database`` of the session's catalogue, by default the current one."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark, self.store, self.database = spark, TableStore(spark, root), database

    def _name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`" if self.database else f"`{table}`"

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self._name(name))

    def name(self, *tables: str) -> None:
        """Let each name stand for its table's newest committed version. A new session calls this to find the tables again."""
        for table in tables:
            path = self.store.current_path(table)
            if path is None:
                raise FileNotFoundError(f"{table} has not been written")
            self.spark.sql(f"CREATE OR REPLACE VIEW {self._name(table)} AS SELECT * FROM parquet.`{path}`")

    def publish(self, star: Star) -> None:
        """Build the five star tables and name them once all are written."""
        failed = [f"{r.table_name}: {r.error}" for r in build_star(star, self.store).collect() if r.status != "success"]
        if failed:
            raise RuntimeError("; ".join(failed))
        self.name(*STAR_TABLES)

    def keep(self, name: str, report: DataFrame) -> DataFrame:
        """Store a report under its name. Its few rows go to one file, which keeps their order."""
        written = self.store.write(name, report.coalesce(1))
        if written.status != "success":
            raise RuntimeError(f"{name}: {written.error}")
        self.name(name)
        return self.table(name)


#: Each report with the column that holds its revenue, if any.
REPORTS: dict[str, tuple[Callable[[Warehouse], DataFrame], str | None]] = {
    "star_row_counts": (lambda w: reports.star_row_counts({n: w.table(n) for n in STAR_TABLES}), None),
    "fact_null_profile": (lambda w: reports.null_profile(w.table("fact_orders"), reports.FACT_NULL_COLUMNS), None),
    "star_detail": (
        lambda w: reports.star_detail(
            reports.first_items(w.table("fact_orders"), 10),
            w.table("dim_customers"),
            w.table("dim_sellers"),
            w.table("dim_products"),
            covered_days(w.table("dim_date")),
            n=10,
        ),
        None,
    ),
    "monthly_revenue": (lambda w: reports.monthly_revenue(w.table("fact_orders"), covered_days(w.table("dim_date"))), "total_revenue"),
    "customer_statistics": (lambda w: reports.customer_statistics(w.table("fact_orders"), w.table("dim_customers")), None),
    "most_reviewed_products": (lambda w: reports.most_reviewed_products(w.table("fact_orders"), w.table("dim_products")), "total_revenue"),
    "revenue_by_location": (lambda w: reports.revenue_by_location(w.table("fact_orders"), w.table("dim_customers")), "revenue"),
}


def run_reports(warehouse: Warehouse, parallel: int = 4) -> DataFrame:
    """Answer and store all reports. Returns each one's name, number of rows, columns and total revenue, if it has any."""

    def run(name: str) -> tuple:
        make, money = REPORTS[name]
        stored = warehouse.keep(name, make(warehouse))
        total = F.sum(F.col(money).cast("decimal(28,2)")) if money else F.lit(None)
        rows, revenue = stored.agg(F.count(F.lit(1)), total.cast("decimal(28,2)")).first()
        return name, rows, stored.columns, revenue

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return warehouse.spark.createDataFrame(list(pool.map(run, REPORTS)), REPORT_SCHEMA)
