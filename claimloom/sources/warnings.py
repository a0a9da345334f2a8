"""Readers for provider warnings.

In an export, warnings are nested in the provider master rows. The first job that records a warning or reloads the
master migrates them to a dedicated table, which is the source of truth from then on.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from claimloom.sources.files import read_table
from claimloom.sources.tables import PROVIDERS, WARNINGS
from claimloom.sources.warehouse import Warehouse


def explode_warnings(providers: DataFrame) -> DataFrame:
    return providers.select("prpr_id", inline("warnings"))


def read_warnings(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.read(WARNINGS)
        if warehouse.holds(WARNINGS)
        else explode_warnings(warehouse.read(PROVIDERS))
    )


def open_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Read provider warnings from a warehouse or a folder of exported tables."""
    warehouse = Warehouse(spark, folder)
    return (
        read_warnings(warehouse)
        if warehouse.version
        else explode_warnings(read_table(spark, folder, PROVIDERS))
    )
