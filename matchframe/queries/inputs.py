"""Access to the standard tables in a data directory, each stored as ``<table_name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from matchframe.runtime import scratch_folder, spread
from matchframe.schemas import TABLE_SCHEMAS
from matchframe.sources.csv_files import write_csv


def table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table using its schema from :data:`matchframe.schemas.TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def export_table_to_csv(
    spark: SparkSession, data_dir: str, table_name: str, gzip: bool = False
) -> str:
    """Export a table to a scratch directory as CSV, the jobs' interchange format, and return its path."""
    csv_path = scratch_folder(spark, table_name)
    write_csv(spread(load_table(spark, data_dir, table_name)), csv_path, gzip)
    return csv_path


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive of cleaned matches."""
    return load_table(spark, data_dir, "cleaned_matches")


def load_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored match features."""
    return load_table(spark, data_dir, "match_features")


def load_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the predictions made by tipsters and models."""
    return load_table(spark, data_dir, "forecasts")
