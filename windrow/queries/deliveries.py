"""Ingest the delivered directory tree of per-farm CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.runtime import new_shared_path
from windrow.sources.folder_tree import DeliveryStore, list_csv_files
from windrow.sources.tables import read_table


def scan_folder_depth(
    spark: SparkSession, data_dir: str, max_depth: int = 1
) -> DataFrame:
    """List the CSV files under each farm's directory, up to `max_depth` subdirectories deep."""
    return list_csv_files(read_table(spark, data_dir, "csv_lines"), max_depth)


def load_primary_csv(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse each feature file line into typed values or an error status. Store valid rows and quarantine the rest."""
    store = DeliveryStore(spark, store_dir or new_shared_path(spark, "deliveries"))
    return store.load_features(read_table(spark, data_dir, "csv_lines"))


def pair_headerless_targets(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Join each feature file line to its target. Store aligned targets and report row count mismatches."""
    store = DeliveryStore(spark, store_dir or new_shared_path(spark, "deliveries"))
    return store.load_targets(read_table(spark, data_dir, "csv_lines"))
