"""Staging views that only rename and cast source columns. All order jobs build on these."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from priceloom.functions.money import round_to_cents
from priceloom.sources.tables import read_table


@dataclass
class Staging:
    """Staging views over one data directory. Amounts are exposed both raw and rounded to cents for exact sums."""

    spark: SparkSession
    data_dir: str

    @cached_property
    def orders(self) -> DataFrame:
        view = self._view(
            "orders",
            order_id="o_orderkey",
            customer_id="o_custkey",
            status="o_orderstatus",
            total_amount="o_totalprice",
            created_at="o_orderdate",
        )
        return view.withColumn("amount", round_to_cents(col("total_amount")))

    @cached_property
    def lines(self) -> DataFrame:
        view = self._view(
            "lineitem",
            order_id="l_orderkey",
            line_number="l_linenumber",
            product_id="l_partkey",
            seller_id="l_suppkey",
            quantity="l_quantity",
            line_price="l_extendedprice",
            return_flag="l_returnflag",
        )
        return view.withColumn("line_amount", round_to_cents(col("line_price")))

    @cached_property
    def products(self) -> DataFrame:
        return self._view(
            "part",
            product_id="p_partkey",
            product_title="p_name",
            category_family="p_type",
        )

    @cached_property
    def customers(self) -> DataFrame:
        return self._view(
            "customer",
            customer_id="c_custkey",
            customer_name="c_name",
            country_id="c_nationkey",
        )

    @cached_property
    def sellers(self) -> DataFrame:
        return self._view("supplier", seller_id="s_suppkey", seller_name="s_name")

    @cached_property
    def countries(self) -> DataFrame:
        return self._view("nation", country_id="n_nationkey", country="n_name")

    def _view(self, table: str, **column_mapping: str) -> DataFrame:
        df = read_table(self.spark, self.data_dir, table)
        return df.select(*column_mapping.values()).toDF(*column_mapping)
