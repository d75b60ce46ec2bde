"""Revenue breakdowns by time and country, the daily revenue trend, and drill-downs into anomalous days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronmap.config import DEFAULTS
from patronmap.functions.formatting import shortened
from patronmap.functions.numeric import to_cents
from patronmap.operators.cleaning import ORDER_COLUMNS, estimate_partition_count
from patronmap.operators.ranking import get_top_rows
from patronmap.session import repartition_by_keys
from patronmap.sources.schemas import CUSTOMER_KEY

# Each day is replicated to every date bucket whose LOESS windows include it, so this also caps the replication factor.
TREND_DATE_BUCKETS = 64


def compute_daily_revenue(sales: DataFrame) -> DataFrame:
    """Return gross revenue and the distinct invoice count for each day with sales."""
    return sales.groupBy("sale_date").agg(
        F.sum("amount").alias("revenue"),
        F.count_distinct("invoice_no").alias("invoices"),
    )


def compute_revenue_by_weekday(sales: DataFrame) -> DataFrame:
    """Return gross revenue per day of the week, where Monday is 1."""
    weekday_no = (F.weekday("sale_date") + 1).alias("weekday_no")
    return sales.groupBy(weekday_no, "weekday_name").agg(
        F.sum("amount").alias("revenue")
    )


def compute_revenue_by_hour(sales: DataFrame) -> DataFrame:
    """Return gross revenue per hour of the day."""
    return sales.groupBy("sale_hour").agg(F.sum("amount").alias("revenue"))


def get_top_countries(sales: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` countries by gross revenue, including ties, with their share of total revenue."""
    country_revenue = sales.groupBy("country").agg(F.sum("amount").alias("revenue"))
    return country_revenue.withColumns(
        {
            "share": F.try_divide(
                "revenue", country_revenue.select(F.sum("revenue")).scalar()
            ),
            "revenue_rank": F.rank().over(Window.orderBy(to_cents("revenue").desc())),
        }
    ).filter(F.col("revenue_rank") <= n)


def with_revenue_trend(
    daily: DataFrame, span: float = DEFAULTS.reports.trend_span
) -> DataFrame:
    """Add a LOESS trend and the residual to daily revenue (Cleveland and Devlin 1988).

    Fits a local quadratic for each day, using tricube weights over the nearest ``span`` fraction of trading days.
    Days without sales are treated as missing, not zero. The cost depends on the number of days, not of sales.
    The number of day pairs is quadratic, so they are aggregated map-side and never shuffled or materialized.
    """
    distances = F.sort_array(
        F.transform("near_dates", lambda day: F.abs(F.datediff(day, "sale_date")))
    )
    weighted = (
        _with_neighbour_candidates(daily, span)
        .withColumn(
            "reach", F.greatest(F.get(distances, F.col("neighbours") - 1), F.lit(1))
        )
        .withColumn("near", F.explode(F.arrays_zip("near_dates", "near_revenues")))
        .withColumn("rise", F.col("near.near_revenues") - F.col("revenue"))
        .withColumn("u", F.datediff("near.near_dates", "sale_date") / F.col("reach"))
        .withColumn(
            "weight", F.when(F.abs("u") < 1, F.pow(1 - F.pow(F.abs("u"), 3), 3))
        )
    )
    terms = [F.col("weight") * F.pow("u", power) for power in range(5)]
    moments = weighted.groupBy("stretch", "fit_no").agg(
        *(F.first(column).alias(column) for column in daily.columns),
        F.count_if(F.col("weight") > 0).alias("weighted_days"),
        *(F.sum(term).alias(f"s{power}") for power, term in enumerate(terms)),
        *(
            F.sum(term * F.col("rise")).alias(f"t{power}")
            for power, term in enumerate(terms[:3])
        ),
    )
    # A quadratic fits three or fewer points exactly, so the offset is zero.
    fitted_offset = F.when(
        F.col("weighted_days") > 3, _quadratic_intercept()
    ).otherwise(0.0)
    trend = moments.select(
        *daily.columns, (F.col("revenue") + fitted_offset).alias("trend")
    )
    return trend.withColumn("residual", F.col("revenue") - F.col("trend"))


def _with_neighbour_candidates(daily: DataFrame, span: float) -> DataFrame:
    """Add arrays with the dates and revenues of each day's candidate nearest ``neighbours``.

    Days are partitioned into contiguous date buckets (the ``stretch`` column). Each bucket is sent to a task once,
    along with the overlapping days needed at its boundaries.
    """
    date_window = Window.orderBy("sale_date")
    day_count = F.count("*").over(
        date_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # The epsilon stops floating-point error from flooring a product such as 0.2 * 35 to the integer below.
    neighbour_count = F.least(
        F.greatest(F.floor(F.col("days") * span + 1e-9), F.lit(1)), "days"
    )
    day_no, fit_no, first_no, neighbours = map(
        F.col, ("day_no", "fit_no", "first_no", "neighbours")
    )

    def get_bucket(day_number: Column) -> Column:
        return F.ceil(
            F.least(F.greatest(day_number, F.lit(1)), "days")
            / F.col("days")
            * TREND_DATE_BUCKETS
        )

    def collect_in_date_order(column: str) -> Column:
        return F.sort_array(F.collect_list(F.struct(day_no, column)))[column]

    buckets = (
        daily.withColumns(
            {"day_no": F.row_number().over(date_window), "days": day_count}
        )
        .withColumn("neighbours", neighbour_count.cast("int"))
        .withColumn(
            "stretch",
            F.explode(
                F.sequence(
                    get_bucket(day_no - neighbours + 1),
                    get_bucket(day_no + neighbours - 1),
                )
            ),
        )
        .repartition(
            min(daily.sparkSession.sparkContext.defaultParallelism, TREND_DATE_BUCKETS),
            "stretch",
        )
        .groupBy("stretch", "neighbours")
        .agg(
            F.min(day_no).alias("first_no"),
            F.collect_list(
                F.when(get_bucket(day_no) == F.col("stretch"), day_no)
            ).alias("own_days"),
            *(collect_in_date_order(column).alias(column) for column in daily.columns),
        )
    )
    start = F.greatest(fit_no - neighbours + 1, first_no)

    def slice_neighbours(column: str) -> Column:
        return F.slice(column, start - first_no + 1, fit_no + neighbours - start)

    return buckets.withColumn("fit_no", F.explode("own_days")).select(
        "stretch",
        fit_no,
        neighbours,
        *(F.get(column, fit_no - first_no).alias(column) for column in daily.columns),
        slice_neighbours("sale_date").alias("near_dates"),
        slice_neighbours("revenue").alias("near_revenues"),
    )


def _quadratic_intercept() -> Column:
    """Solve the normal equations for the intercept with Cramer's rule, using the moments s0 to s4 and t0 to t2."""
    s0, s1, s2, s3, s4, t0, t1, t2 = map(
        F.col, ("s0", "s1", "s2", "s3", "s4", "t0", "t1", "t2")
    )
    cofactor0 = s2 * s4 - s3 * s3
    cofactor1 = s2 * s3 - s1 * s4
    cofactor2 = s1 * s3 - s2 * s2
    return F.try_divide(
        t0 * cofactor0 + t1 * cofactor1 + t2 * cofactor2,
        s0 * cofactor0 + s1 * cofactor1 + s2 * cofactor2,
    )


def get_anomaly_days(trend: DataFrame, n: int = 6) -> DataFrame:
    """Return the ``n`` days with revenue furthest above the trend, ranked in spike_rank."""
    return get_top_rows(
        trend, [to_cents("residual").desc(), F.asc("sale_date")], n, "spike_rank"
    )


def collect_anomaly_dates(trend: DataFrame, n: int = 6) -> list[date]:
    """Collect the anomaly dates to the driver, so they can filter line items as literals before any shuffle."""
    return [
        row.sale_date
        for row in get_anomaly_days(trend, n).select("sale_date").collect()
    ]


def _build_date_filter(days: Sequence[date]) -> Column:
    """Build range predicates on the stored timestamp, which push down to the scan unlike a filter on its date."""

    def start_of_day(day: date) -> Column:
        return F.lit(day.isoformat()).cast("timestamp_ntz")

    timestamp = F.col("invoice_date")
    predicates = (
        (timestamp >= start_of_day(day))
        & (timestamp < start_of_day(day + timedelta(days=1)))
        for day in days
    )
    return reduce(or_, predicates, F.lit(False))


def get_anomaly_invoices(
    sales: DataFrame, days: Sequence[date], n: int = 10
) -> DataFrame:
    """Return the ``n`` largest invoices on the given days, ranked in invoice_rank."""
    invoice_keys = ["sale_date", "invoice_no", CUSTOMER_KEY, "country"]
    orders = (
        sales.filter(_build_date_filter(days))
        .groupBy(*invoice_keys, "invoice_date")
        .agg(F.sum("amount").alias("amount"), F.count("*").alias("lines"))
    )
    # A few days can contain most of the sales, so estimate the partition count from the unfiltered input.
    invoices = (
        repartition_by_keys(orders, estimate_partition_count(sales), *invoice_keys)
        .groupBy(*invoice_keys)
        .agg(
            F.sum("amount").alias("invoice_revenue"), F.sum("lines").alias("line_items")
        )
    )
    sort_order = [
        to_cents("invoice_revenue").desc(),
        *map(F.asc_nulls_last, invoice_keys),
    ]
    return get_top_rows(invoices, sort_order, n, "invoice_rank")


def get_anomaly_products(
    sales: DataFrame, days: Sequence[date], n: int = 8
) -> DataFrame:
    """Return the top ``n`` products by total revenue across the given days, ranked in product_rank."""
    product_keys = ["stock_code", "description"]
    sum_exprs = [F.sum(name).alias(name) for name in ("amount", "quantity")]
    order_products = (
        sales.filter(_build_date_filter(days))
        .groupBy(*ORDER_COLUMNS, *product_keys)
        .agg(*sum_exprs)
    )
    products = (
        repartition_by_keys(
            order_products, estimate_partition_count(sales), *product_keys, "invoice_no"
        )
        .groupBy(*product_keys, "invoice_no")
        .agg(*sum_exprs)
        .groupBy(*product_keys)
        .agg(
            shortened(F.col("description")).alias("short_description"),
            F.sum("amount").alias("revenue"),
            F.sum("quantity").alias("quantity"),
            F.count("invoice_no").alias("invoices"),
        )
    )
    return get_top_rows(
        products,
        [to_cents("revenue").desc(), *map(F.asc_nulls_last, product_keys)],
        n,
        "product_rank",
    )
