"""Models trained on warehouse data. Each prediction output includes held-out rows for evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32


def is_held_out(customers_df: DataFrame) -> Column:
    """Flag a 20% holdout by customer ID (hashed if a string). These customers are scored but not trained on."""
    numeric_id = (
        crc32("customer_id")
        if ("customer_id", "string") in customers_df.dtypes
        else col("customer_id")
    )
    return numeric_id % 5 == 0
