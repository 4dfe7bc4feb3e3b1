"""Tests for column profiling of catalog tables."""

from tests.compare import assert_rows_equal
from tests.effort import largest_row_count
from tickloom.sources.catalog import profile_columns


def test_profile_is_exact_without_exploding_rows_per_column(spark):
    spark.range(3000).selectExpr(
        "id",
        "nullif(int(id % 3), 0) AS side",
        "repeat(' ', id % 5) AS note",
        "id / 7 AS rate",
    ).createOrReplaceTempView("profiled")
    with largest_row_count(spark) as peak_row_count:
        assert_rows_equal(
            profile_columns(spark, {"profiled": ["id", "side", "note", "rate"]}),
            [
                ("profiled", "id", "bigint", 3000, 0, 3000),
                ("profiled", "side", "int", 3000, 1000, 2),
                ("profiled", "note", "string", 3000, 0, 5),
                ("profiled", "rate", "double", 3000, 0, None),
            ],
        )
    assert peak_row_count[0] == 3000
