"""Top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

# Up to this rank, Spark applies the window group limit in each task before the shuffle.
MAX_RANK = 1000


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows per group, with ``rank_num``. Skewed groups shuffle only that many per task."""
    if not 1 <= limit <= MAX_RANK:
        raise ValueError(f"The limit must lie between 1 and {MAX_RANK}")
    ranked = df.withColumn(
        "rank_num",
        row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked.filter(col("rank_num") <= limit).withColumn(
        "rank_num", col("rank_num").cast("long")
    )
