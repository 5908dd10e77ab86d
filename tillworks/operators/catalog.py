"""Encode sold products as integer indices, for compact product pairs and array lookups."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tillworks.operators import running
from tillworks.operators.skew import join_dimension
from tillworks.sources.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class Catalog:
    """An order-preserving mapping from product ID (`name`) to index (`number`), and its size."""

    products: DataFrame
    size: int

    @classmethod
    def of(cls, sales: DataFrame) -> "Catalog":
        """Assign a zero-based index to each distinct `product_id`."""
        product_ids = sales.selectExpr("product_id AS name").distinct()
        indexed_products = running.with_global_running_aggregates(
            product_ids, ["name"], number=running.total(lit(1))
        )
        products, metrics = materialize_with_metrics(
            indexed_products.selectExpr("name", "int(number) AS number"),
            size=count("*"),
        )
        return cls(products, metrics["size"])

    def purchases(self, dated_sales: DataFrame) -> DataFrame:
        """Materialize each purchase's customer, timestamp and product index (as `product_id`)."""
        passthrough_cols = ("customer_id", "transaction_timestamp")
        sales = dated_sales.selectExpr(*passthrough_cols, "product_id AS name")
        indexed_sales = join_dimension(sales, self.products, ["name"])
        return materialize(
            indexed_sales.selectExpr(*passthrough_cols, "number AS product_id")
        )

    def named(self, df: DataFrame, index_col: str) -> DataFrame:
        """Replace the indices in `index_col` with the original product IDs."""
        joined_df = join_dimension(
            df, self.products.toDF("name", index_col), [index_col]
        )
        return joined_df.withColumn(index_col, col("name")).select(df.columns)
