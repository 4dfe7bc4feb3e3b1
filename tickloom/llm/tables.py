"""Reader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.inputs import get_input_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `pages`, `benchmark` or `labels` table, including any extra columns."""
    return spark.read.parquet(get_input_path(data_dir, name))
