"""SQL views over the stored tables, with a flattened view for each type of nested child record."""

from collections.abc import Iterable

from claimloom.operators.intake import staged_lines, staged_provider_entries
from claimloom.operators.payment import claim_links
from claimloom.reports.collection import case_history
from claimloom.sources.tables import CASES, PATIENT, RECEIVABLES, STAGED_CLAIMS, Table
from claimloom.sources.warehouse import Warehouse
from claimloom.sources.warnings import read_warnings

# Maps each view name to its parent table and the function that flattens it.
FLAT_VIEWS = {
    "staged_lines": (STAGED_CLAIMS, staged_lines),
    "staged_providers": (STAGED_CLAIMS, staged_provider_entries),
    "staged_patients": (STAGED_CLAIMS, lambda df: df.select("clcl_id", *PATIENT)),
    "claim_links": (RECEIVABLES, claim_links),
    "case_history": (CASES, case_history),
}


def create_views(warehouse: Warehouse, tables: Iterable[Table]) -> None:
    """Register temporary views for each table and its nested child records, as of the warehouse's version."""
    for table in tables:
        df = warehouse.read(table)
        df.createOrReplaceTempView(table.name)
        for name, (parent, flatten) in FLAT_VIEWS.items():
            if parent is table:
                flatten(df).createOrReplaceTempView(name)
    read_warnings(warehouse).distinct().createOrReplaceTempView("provider_warnings")
