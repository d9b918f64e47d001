"""Prosthesis orders, read from the same CRM change data capture feed as the customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import DecimalType

from myolake.functions.json_values import as_decimal, as_integer, as_text
from myolake.operators.changes import parse_envelopes
from myolake.operators.ordering import max_row_per_key

MONEY = DecimalType(18, 2)

_ORDER_KEYS = ("id", "customer_id", "status", "amount")


def get_current_orders(envelopes: DataFrame) -> DataFrame:
    """Return the latest state of each order, excluding deleted orders.

    Changes are ordered by CRM log position, with `envelope_id` breaking ties. A change without an
    integer id or log position cannot be applied and is dropped. Other mistyped values become null.
    """
    row = col("row")
    changes = parse_envelopes(envelopes, ["orders"], _ORDER_KEYS).select(
        as_integer(row["id"]).alias("order_id"),
        as_integer(row["customer_id"]).alias("customer_id"),
        as_text(row["status"]).alias("status"),
        as_decimal(row["amount"], MONEY).alias("amount"),
        "captured_at",
        "deleted",
        "seq",
        "envelope_id",
    )
    valid_changes = changes.dropna(subset=["order_id", "seq"])
    latest_changes = max_row_per_key(
        valid_changes, ["order_id"], ["seq", "envelope_id"]
    )
    return latest_changes.filter("NOT deleted").drop("deleted", "envelope_id")


def compute_order_totals(orders: DataFrame) -> DataFrame:
    """Aggregate order counts and amounts by customer and status."""
    return orders.groupBy("customer_id", "status").agg(
        count("*").alias("order_count"),
        count_if(col("amount").isNull()).alias("unpriced_orders"),
        F.sum("amount").alias("total_amount"),
        F.max("captured_at").alias("last_captured_at"),
    )
