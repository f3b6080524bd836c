"""Frequently used SQL queries. Each one can be pasted into the SQL console unchanged."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.tables import read_star

_LINE_AMOUNT_SQL = "CASE WHEN abs(line_amount) < 1e12 THEN CAST(line_amount AS DECIMAL(18, 2)) ELSE 0 END"

REGION_CATEGORY_REVENUE = f"""
SELECT
  store_region,
  category,
  count(*) AS line_count,
  CAST(sum({_LINE_AMOUNT_SQL}) AS DECIMAL(18, 2)) AS revenue,
  count(*) FILTER (WHERE transaction_type = 'Refund') AS refund_lines,
  count(DISTINCT customer_id) AS customer_count
FROM sales
LEFT JOIN stores USING (store_id)
LEFT JOIN products USING (product_id)
LEFT JOIN transactions USING (transaction_id)
GROUP BY store_region, category
"""

STORE_LEAGUE_TABLE = f"""
SELECT
  store_region,
  store_name,
  revenue,
  rank() OVER best_first AS region_rank,
  ntile(4) OVER (PARTITION BY store_region ORDER BY revenue DESC, store_name) AS quartile,
  CAST((first_value(revenue) OVER best_first) - revenue AS DECIMAL(18, 2)) AS behind_leader
FROM (
  SELECT store_region, store_name, CAST(sum({_LINE_AMOUNT_SQL}) AS DECIMAL(18, 2)) AS revenue
  FROM sales JOIN stores USING (store_id)
  WHERE store_region IS NOT NULL AND store_name IS NOT NULL
  GROUP BY store_region, store_name
)
WINDOW best_first AS (PARTITION BY store_region ORDER BY revenue DESC)
"""

# The windows run over one row per store and day, so partition size is bounded by the number of days.
STORE_MANAGER_TENURES = """
SELECT
  store_name,
  store_manager,
  min(sale_day) AS first_day,
  max(sale_day) AS last_day,
  sum(line_count) AS line_count,
  datediff(max(sale_day), min(sale_day)) + 1 AS days_in_charge,
  min_by(day_before, sale_day) AS previous_manager
FROM (
  SELECT
    *, count_if(store_manager IS DISTINCT FROM day_before) OVER (PARTITION BY store_name ORDER BY sale_day) AS tenure
  FROM (
    SELECT *, lag(store_manager) OVER (PARTITION BY store_name ORDER BY sale_day) AS day_before
    FROM (
      SELECT
        store_name,
        sale_day,
        min_by(store_manager, struct(-line_count, store_manager)) AS store_manager,
        sum(line_count) AS line_count
      FROM (
        SELECT store_name, store_manager, CAST(transaction_date AS DATE) AS sale_day, count(*) AS line_count
        FROM sales JOIN stores USING (store_id) JOIN transactions USING (transaction_id)
        WHERE store_name IS NOT NULL AND store_manager <> '' AND transaction_date IS NOT NULL
        GROUP BY ALL
      )
      GROUP BY store_name, sale_day
    )
  )
)
GROUP BY store_name, store_manager, tenure
"""

UNSOLD_PRODUCTS = """
SELECT product_id, sku, product_name, unit_price, supplier
FROM products
WHERE NOT EXISTS (
  SELECT 1 FROM (SELECT DISTINCT product_id FROM sales) sold WHERE sold.product_id = products.product_id
)
"""


def region_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the star schema for net revenue, refund lines and customers by store region and product category."""
    return read_star(spark, data_dir).sql(REGION_CATEGORY_REVENUE)


def store_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's rank and quartile by net revenue within its region, and its gap to the top store."""
    return read_star(spark, data_dir).sql(STORE_LEAGUE_TABLE)


def store_manager_tenures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive manager tenures and predecessors for each store, which the store dimension does not record.

    Each day is assigned to the manager with the most sales lines, with ties broken alphabetically. A new
    tenure starts whenever the manager changes, so a returning manager gets a separate tenure.
    """
    return read_star(spark, data_dir).sql(STORE_MANAGER_TENURES)


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension rows that are not referenced by any sale."""
    return read_star(spark, data_dir).sql(UNSOLD_PRODUCTS)
