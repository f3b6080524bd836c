"""Revenue reports by store, region, time and payment method.

Revenue is always the sum of ``line_amount``. Joining to sales repeats a transaction's amount on each
of its lines, so that amount is summed only when the transactions table is read without a join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import (
    truncate_to_day,
    truncate_to_month,
    within_days,
    within_years,
)
from tillstar.functions.money import (
    exact_product,
    from_hundredths,
    to_hundredths,
    safe_divide,
    sum_or_zero,
)
from tillstar.functions.nulls import is_not_null_or_nan
from tillstar.functions.statistics import median_of_sorted
from tillstar.functions.text import ascii_lower
from tillstar.operators.ordering import add_row_numbers
from tillstar.operators.salting import with_group_totals
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import read_star

PAYMENT_METHODS = ("card", "cash", "mobile", "voucher")


def store_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's monthly revenue, growth over the previous calendar month and year-to-date total."""
    month_window = Window.partitionBy("store_name").orderBy("sale_month")
    ytd_window = Window.partitionBy("store_name", F.year("sale_month")).orderBy(
        "sale_month"
    )
    is_consecutive = F.lag("sale_month").over(month_window) == F.add_months(
        "sale_month", -1
    )
    cents = F.col("cents")
    previous_cents = F.col("previous")
    return (
        read_star(spark, data_dir)
        .totals_having("store_name", "transaction_date")
        .groupBy(
            "store_name", truncate_to_month("transaction_date").alias("sale_month")
        )
        .agg(F.sum("cents").alias("cents"))
        .withColumn("previous", F.when(is_consecutive, F.lag(cents).over(month_window)))
        .select(
            "store_name",
            "sale_month",
            from_hundredths(cents).alias("revenue"),
            from_hundredths(previous_cents).alias("previous_revenue"),
            F.when(
                previous_cents > 0, safe_divide(cents - previous_cents, previous_cents)
            ).alias("growth"),
            from_hundredths(F.sum(cents).over(ytd_window)).alias("year_to_date"),
        )
    )


def daily_revenue_calendar(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2022, 1, 1),
    last_day: date = date(2023, 12, 31),
) -> DataFrame:
    """Compute zero-filled daily revenue per region over the date range, with trailing 7- and 28-day totals."""
    star = read_star(spark, data_dir)
    receipts = star.totals_having("store_region", "transaction_date")
    daily = _daily_revenue(
        receipts.where(within_days("transaction_date", first_day, last_day))
    )
    regions = star.stores.select("store_region").dropna().distinct()
    date_spine = regions.withColumn(
        "sale_day", F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
    )

    def sum_trailing(days: int) -> Column:
        window = (
            Window.partitionBy("store_region")
            .orderBy("sale_day")
            .rowsBetween(1 - days, Window.currentRow)
        )
        return from_hundredths(F.sum("cents").over(window)).alias(f"revenue_{days}d")

    revenue = from_hundredths("cents").alias("revenue")
    return (
        date_spine.join(daily, ["store_region", "sale_day"], "left")
        .fillna(0)
        .select(
            "store_region",
            "sale_day",
            "line_count",
            revenue,
            sum_trailing(7),
            sum_trailing(28),
        )
    )


def revenue_anomaly_days(
    spark: SparkSession, data_dir: str, mad_threshold: int = 5
) -> DataFrame:
    """Find days on which a region's revenue is an outlier relative to its median for that weekday.

    ``mad_threshold`` is measured in median absolute deviations (MAD), which are robust to outliers.
    The collected arrays are bounded by the number of days, regardless of sales volume.
    """
    daily = _daily_revenue(
        read_star(spark, data_dir).totals_having("store_region", "transaction_date")
    )
    median = F.col("usual_revenue")
    mad = F.col("spread")
    day_record = F.struct(from_hundredths("cents").alias("revenue"), "sale_day")
    deviation = F.col("revenue") - median
    return (
        daily.groupBy("store_region", F.weekday("sale_day"))
        .agg(F.sort_array(F.collect_list(day_record)).alias("days"))
        .withColumn(
            "usual_revenue",
            median_of_sorted(F.col("days.revenue")).cast("decimal(24,4)"),
        )
        .withColumn(
            "deviations",
            F.sort_array(
                F.transform("days.revenue", lambda revenue: F.abs(revenue - median))
            ),
        )
        .withColumn(
            "spread", median_of_sorted(F.col("deviations")).cast("decimal(24,4)")
        )
        .select("store_region", median, mad, F.inline("days"))
        .where((mad > 0) & (F.abs(deviation) > mad * mad_threshold))
        .select(
            "store_region",
            "sale_day",
            "revenue",
            median,
            mad,
            safe_divide(deviation, mad).alias("score"),
        )
    )


def trading_hours_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each store's sales by weekday (1 is Monday) and hour.

    Timestamps at exactly midnight are excluded because they indicate that no time was recorded.
    """
    return (
        read_star(spark, data_dir)
        .totals_having("store_name", "transaction_date")
        .where(
            F.col("transaction_date")
            != truncate_to_day("transaction_date").cast("timestamp_ntz")
        )
        .groupBy(
            "store_name",
            (F.weekday(truncate_to_day("transaction_date")) + 1).alias("weekday"),
            F.hour("transaction_date").alias("hour_of_day"),
        )
        .agg(
            F.count_distinct("transaction_id").alias("transaction_count"),
            F.sum("lines").alias("line_count"),
            from_hundredths(F.sum("cents")).alias("revenue"),
        )
    )


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly transaction amounts into one column per payment method, matched case-insensitively."""
    method = ascii_lower(F.col("payment_method"))
    pivot_cols = [
        from_hundredths(
            sum_or_zero(F.when(F.col("method") == name, F.col("cents")))
        ).alias(name)
        for name in (*PAYMENT_METHODS, "other")
    ]
    return (
        read_star(spark, data_dir)
        .transactions.select(
            truncate_to_month("transaction_date").alias("sale_month"),
            F.when(method.isin(*PAYMENT_METHODS), method)
            .otherwise("other")
            .alias("method"),
            to_hundredths("transaction_amount").alias("cents"),
        )
        .groupBy("sale_month")
        .agg(
            F.count("*").alias("transaction_count"),
            *pivot_cols,
            from_hundredths(sum_or_zero("cents")).alias("total"),
        )
    )


def discount_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each transaction's discount to its lines pro rata by amount, and compute their net amounts.

    Uses the largest remainder method: shares are rounded down and leftover cents go to the largest
    remainders, so the shares sum exactly to the discount. Only eligible lines are ranked.
    """
    sales = materialize(
        read_star(spark, data_dir)
        .sales_with("transaction_discount")
        .withColumns(
            {
                "cents": to_hundredths("line_amount"),
                "discount": to_hundredths("transaction_discount"),
            }
        )
        .select("sale_id", "transaction_id", "cents", "discount")
    )
    is_eligible = ((F.col("cents") > 0) & (F.col("discount") > 0)).eqNullSafe(True)
    # Lines of a typical receipt have adjacent sale IDs, so this salt mostly splits only very large transactions.
    salt = F.shiftright("sale_id", 8)
    prorated = (
        with_group_totals(
            sales.where(is_eligible), ["transaction_id"], salt, weight=F.sum("cents")
        )
        .withColumn("claim", exact_product(F.col("discount"), F.col("cents")))
        .select(
            *sales.columns,
            F.expr("claim div weight AS whole"),
            F.expr("claim % weight AS remainder"),
        )
    )
    ranked = add_row_numbers(
        prorated, ["transaction_id", F.desc("remainder"), "sale_id"], "place"
    )
    round_up_cutoff = F.min("place") + F.max("discount") - F.sum("whole")
    allocated = with_group_totals(
        ranked, ["transaction_id"], salt, cutoff=round_up_cutoff
    ).select(
        *sales.columns,
        (F.col("whole") + (F.col("place") < F.col("cutoff")).cast("int")).alias(
            "share"
        ),
    )
    return allocated.unionByName(
        sales.where(~is_eligible).withColumn("share", F.lit(0))
    ).select(
        "sale_id",
        "transaction_id",
        from_hundredths("share").alias("discount_share"),
        from_hundredths(F.col("cents") - F.col("share")).alias("net_amount"),
    )


def search_sales_lines(
    spark: SparkSession,
    data_dir: str,
    product_text: str = "deluxe",
    payment_methods: tuple[str, ...] = ("Card", "Mobile"),
    min_qty: float = 2.0,
    max_qty: float = 10.0,
    year: int = 2023,
    excluded_category: str = "Toys",
) -> DataFrame:
    """Return sales matching all filters, with a size band. Each predicate is pushed down to its table's scan."""
    amount = F.col("line_amount")
    band = (
        F.when(amount < 100, "small")
        .when(amount < 1000, "medium")
        .when(is_not_null_or_nan("line_amount"), "large")
    )
    return (
        read_star(spark, data_dir)
        .sales_with(
            "transaction_date",
            "payment_method",
            "store_name",
            "sku",
            "product_name",
            "category",
        )
        .where(
            ascii_lower(F.col("product_name")).contains(
                ascii_lower(F.lit(product_text))
            )
        )
        .where(F.col("payment_method").isin(*payment_methods))
        .where(F.col("qty").between(min_qty, max_qty))
        .where(within_years("transaction_date", year, year))
        .where(~F.col("category").eqNullSafe(excluded_category))
        .select(
            "sale_id",
            "transaction_date",
            "store_name",
            "sku",
            "qty",
            "line_amount",
            band.alias("size_band"),
        )
    )


def _daily_revenue(receipts: DataFrame) -> DataFrame:
    return receipts.groupBy(
        "store_region", truncate_to_day("transaction_date").alias("sale_day")
    ).agg(F.sum("lines").alias("line_count"), F.sum("cents").alias("cents"))
