"""The warehouse's star schema: the sales fact table and its four dimensions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import revenue_cents
from tillstar.functions.nulls import all_not_null
from tillstar.operators.salting import salted_left_join
from tillstar.schema import (
    CLEAN_COLUMNS,
    CUSTOMERS,
    PRODUCTS,
    SALE_KEYS,
    STAR_COLUMNS,
    STORES,
    TRANSACTIONS,
    Dimension,
)

# Joined columns add to every later shuffle, so join the narrow dimensions first and the smallest table last.
_JOIN_ORDER = (TRANSACTIONS, PRODUCTS, CUSTOMERS, STORES)


@dataclass(frozen=True)
class Star:
    customers: DataFrame
    stores: DataFrame
    products: DataFrame
    transactions: DataFrame
    sales: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables by name, in load order."""
        return {name: getattr(self, name) for name in STAR_COLUMNS}

    def where(self, condition: Column) -> "Star":
        """Return a copy with the sales fact table filtered by ``condition``."""
        return replace(self, sales=self.sales.where(condition))

    def describe(self, df: DataFrame, *attributes: str) -> DataFrame:
        """Left join dimension attributes onto aggregates that have the sales foreign keys. Unmatched keys yield nulls.

        Only dimensions that contain a requested attribute are joined.
        """
        for dimension, columns in _group_attributes_by_dimension(attributes).items():
            df = df.join(
                getattr(self, dimension.name).select(dimension.key, *columns),
                dimension.key,
                "left",
            )
        return df

    def sales_with(self, *attributes: str) -> DataFrame:
        """Left join dimension attributes onto the sales, salting skewed keys such as the anonymous customer."""
        df = self.sales
        for dimension, columns in _group_attributes_by_dimension(attributes).items():
            dimension_df = getattr(self, dimension.name).select(dimension.key, *columns)
            df = salted_left_join(
                df, dimension_df, dimension.key, spread_by="sale_id", like=self.sales
            )
        return df

    def sales_having(self, *attributes: str) -> DataFrame:
        """Like ``sales_with``, but keep only rows where all ``attributes`` are non-null."""
        return self.sales_with(*attributes).where(all_not_null(*attributes))

    def totals_with(self, *attributes: str, **aggregates: Column) -> DataFrame:
        """Compute ``lines``, revenue in ``cents`` and any extra ``aggregates``, grouped by the dimension keys of ``attributes``.

        Aggregating before joining means the joins process one row per product or receipt
        rather than one per sale, and skewed keys are reduced before the shuffle.
        """
        aggregates = {"lines": F.count("*"), "cents": revenue_cents(), **aggregates}
        grouped_sales = self.sales.groupBy(
            *(dimension.key for dimension in _group_attributes_by_dimension(attributes))
        )
        return self.describe(
            grouped_sales.agg(*(expr.alias(name) for name, expr in aggregates.items())),
            *attributes,
        )

    def totals_having(self, *attributes: str, **aggregates: Column) -> DataFrame:
        """Like ``totals_with``, but keep only rows where all ``attributes`` are non-null."""
        return self.totals_with(*attributes, **aggregates).where(
            all_not_null(*attributes)
        )

    def flatten(self) -> DataFrame:
        """Denormalize to one row per sale, with its five keys, its measures and all dimension attributes."""
        return self.sales_with(*CLEAN_COLUMNS).select(*SALE_KEYS, *CLEAN_COLUMNS)

    def summarize(
        self, summarize_table: Callable[[str, DataFrame], DataFrame]
    ) -> DataFrame:
        """Union the results of ``summarize_table(name, df)`` for all five tables, adding a ``table_name`` column."""
        summaries = {
            name: summarize_table(name, df) for name, df in self.tables().items()
        }
        labelled_dfs = (
            summary_df.select(F.lit(name).alias("table_name"), "*")
            for name, summary_df in summaries.items()
        )
        return reduce(DataFrame.union, labelled_dfs)

    def register_views(self) -> None:
        """Register each table as a temp view in the session it was read with."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    def sql(self, query: str) -> DataFrame:
        """Run a trusted SQL query that references the five tables by name, without leaving temp views behind."""
        ctes = ", ".join(
            f"{name} AS (SELECT * FROM {{{name}}})" for name in STAR_COLUMNS
        )
        return self.sales.sparkSession.sql(f"WITH {ctes} {query}", **self.tables())


def _group_attributes_by_dimension(
    attributes: Sequence[str],
) -> dict[Dimension, list[str]]:
    by_dimension = {
        dimension: [name for name in dimension.attributes if name in attributes]
        for dimension in _JOIN_ORDER
    }
    return {dimension: names for dimension, names in by_dimension.items() if names}
