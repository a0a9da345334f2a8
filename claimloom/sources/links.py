"""Claim-to-receivable lookups through the link table.

A receivable records its originating claim but is stored by reference ID, so the link table serves as a reverse index.
Direct links are only index entries. A shared link also associates the claim with every receivable of that reference.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimloom.sources.ranges import Reach
from claimloom.sources.tables import LINKS, SHARED
from claimloom.sources.warehouse import Warehouse


def derive_direct_links(receivables: DataFrame) -> DataFrame:
    return (
        receivables.select(*LINKS.key)
        .dropna()
        .distinct()
        .withColumn("shared", lit(False))
    )


def read_shared_links(
    warehouse: Warehouse, claim_lookup: Reach | None = None
) -> DataFrame | None:
    """Read all shared links, or at least those matching ``claim_lookup``. Return None if the warehouse has none."""
    if not warehouse.has_rows(LINKS, SHARED):
        return None
    return warehouse.read_partitions(LINKS, [SHARED], claim_lookup).select(*LINKS.key)


def open_shared_links(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read the shared links of the warehouse at ``folder``. Return None for a folder of exported tables."""
    return read_shared_links(Warehouse(spark, folder))


def get_receivable_lookup(warehouse: Warehouse, claim_lookup: Reach) -> Reach | None:
    """Return an ID lookup for the given claims' receivables, or None (no pruning) if there is no link table."""
    if not warehouse.holds(LINKS):
        return None
    claim_ids = claim_lookup.rows.select(col(claim_lookup.column).alias("clcl_id"))
    return Reach(
        warehouse.read(LINKS, claim_lookup).join(claim_ids, "clcl_id", "left_semi"),
        "acpr_ref_id",
    )
