"""Register stored tables in the Spark SQL catalog and profile their columns."""

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.operators.joins import union_all
from tickloom.schemas import DOUBLE
from tickloom.session import run_in_parallel
from tickloom.sources.files import Location


def register_in_catalog(
    qualified_name: str,
    query_template: str,
    location: Location,
    schema: StructType,
    partitioning: list[str],
    folders: list[str],
) -> None:
    """Register `qualified_name` (`namespace.table`) as a view over the Parquet files in `folders`.

    The folders become partitions of an external table, which `query_template` references as
    `{written}`. The view lets readers switch atomically from one set of partitions to the next.
    The namespace is created if it does not exist. Only catalog metadata changes; no data files
    are modified.
    """
    spark, (namespace, table) = location.spark, qualified_name.split(".")
    external_table = f"`{namespace}`.`{table}_files_{hashlib.sha1(location.path.encode()).hexdigest()[:8]}`"
    escaped_path = location.path.replace("'", r"\'")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{namespace}`")
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {external_table} ({schema.toDDL()})
        USING parquet PARTITIONED BY ({", ".join(partitioning)}) LOCATION '{escaped_path}'"""
    )
    existing_partitions = {
        row[0] for row in spark.sql(f"SHOW PARTITIONS {external_table}").collect()
    }
    if new_partitions := set(folders) - existing_partitions:
        spark.sql(
            f"ALTER TABLE {external_table} ADD {' '.join(map(_format_partition_spec, new_partitions))}"
        )
    view_query = query_template.format(written=external_table)
    spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{table}` AS {view_query}")
    if stale_partitions := existing_partitions - set(folders):
        spark.sql(
            f"ALTER TABLE {external_table} DROP {', '.join(map(_format_partition_spec, stale_partitions))}"
        )


def profile_columns(
    spark: SparkSession, columns_by_table: Mapping[str, list[str]]
) -> DataFrame:
    """Return the data type and the row, null and distinct counts for each requested column.

    Distinct counts are skipped for doubles, whose last digits depend on summation order.

    Distinct counts are computed eagerly, with one job per column. In a single aggregation, Spark
    would expand each row into one full-width copy per column and keep every copy in the same
    hash table.
    """
    tables = {
        table_name: spark.table(table_name).select(*columns)
        for table_name, columns in columns_by_table.items()
    }
    columns_to_count = [
        (table_name, field.name)
        for table_name, df in tables.items()
        for field in df.schema
        if field.dataType != DOUBLE
    ]

    def count_distinct(table_column: tuple[str, str]) -> int:
        table_name, column_name = table_column
        values_df = tables[table_name].selectExpr(f"`{column_name}` AS value")
        return values_df.filter("value IS NOT NULL").distinct().count()

    distinct_counts = dict(
        zip(columns_to_count, run_in_parallel(spark, count_distinct, columns_to_count))
    )

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        stats_exprs = (
            f"""named_struct(
                'table_name', '{table_name}',
                'column_name', '{field.name}',
                'data_type', '{field.dataType.simpleString()}',
                'row_count', count(*),
                'null_count', count(*) - count(`{field.name}`),
                'distinct_count', bigint({distinct_counts.get((table_name, field.name), "NULL")}))"""
            for field in df.schema
        )
        return df.agg(F.array(*map(F.expr, stats_exprs)).alias("all")).select(
            F.inline("all")
        )

    return union_all(profile_table(table_name, df) for table_name, df in tables.items())


def _format_partition_spec(folder: str) -> str:
    partition_values = (segment.split("=") for segment in folder.split("/"))
    return f"PARTITION ({', '.join(f'{column} = {value!r}' for column, value in partition_values)})"
