"""Compute prefix sums within arbitrarily large groups, ordered by a uniformly distributed numeric key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES_PER_PARTITION = 2
HASH_BITS = 64


def with_prefix_sum(
    df: DataFrame,
    group_col: str,
    order_col: str,
    amount: Column,
    output_col: str,
    order_bits: int = HASH_BITS,
) -> DataFrame:
    """Add the exclusive prefix sum of ``amount`` within each group. Null group keys form their own group.

    ``order_col`` is an integer of ``order_bits`` bits, such as a hash. Its leading bits partition each group into
    ranges that are summed in separate tasks and then offset by the totals of the preceding ranges, so the result does
    not depend on the number of ranges. Ties are broken by the remaining columns. The DataFrame is read twice.
    """
    n_ranges = RANGES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    leading_bits = F.shiftright(order_col, max(order_bits - n_ranges.bit_length(), 0))
    partition_key = F.struct(
        F.col(group_col).alias("group"), leading_bits.alias("range")
    )
    keyed = df.withColumns({"_part": partition_key, "_amount": amount.cast("bigint")})

    totals = keyed.groupBy("_part").agg(F.sum("_amount").alias("_total"))
    range_window = Window.partitionBy("_part.group").orderBy("_part.range")
    offsets = totals.select(
        "_part", (F.sum("_total").over(range_window) - F.col("_total")).alias("_offset")
    )

    tiebreakers = [
        column
        for column, data_type in df.dtypes
        if column not in (group_col, order_col) and "map<" not in data_type
    ]
    row_window = (
        Window.partitionBy("_part")
        .orderBy(order_col, *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.col("_offset") + F.sum("_amount").over(row_window) - F.col("_amount")
    return keyed.join(offsets, "_part").select(
        *df.columns, prefix_sum.alias(output_col)
    )
