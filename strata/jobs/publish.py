"""Write-audit-publish: a load is written to a work branch and promoted to main only if it passes the audit.

Publishing copies no data: it points main at the branch's folder for every table the branch has written. This includes
the loaded-files ledger, so main's next load reprocesses any files that main had loaded in the meantime.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from strata.plans import quality
from strata.sources import tables
from strata.sources.tables import Table
from strata.sources.warehouse import MAIN_BRANCH, TableNotFoundError, Warehouse

log = logging.getLogger(__name__)

_VIOLATION_CONDITIONS = {
    tables.PRODUCTS: quality.INVALID_PRODUCT_PREDICATE,
    tables.USERS: quality.INVALID_USER_PREDICATE,
    tables.CART_ITEMS: quality.INVALID_ITEM_PREDICATE,
}


@dataclass(frozen=True)
class AuditResult:
    """Row and violation counts for one audited table."""

    n_rows: int
    n_violations: int

    @property
    def passed(self) -> bool:
        return self.n_rows > 0 and self.n_violations == 0


def audit_table(branch: Warehouse, table: Table) -> AuditResult:
    """Count a table's rows and data quality violations. For clean files, both counts need only Parquet statistics."""
    rows = branch.read(table)
    return AuditResult(
        rows.count(),
        (
            rows.where(_VIOLATION_CONDITIONS[table]).count()
            if table in _VIOLATION_CONDITIONS
            else 0
        ),
    )


def audit_and_publish(branch: Warehouse) -> dict[Table, AuditResult]:
    """Audit the medallion tables that a work branch has written, and publish the branch if all of them pass.

    Each table is committed atomically, and an interrupted publish can be completed by rerunning it.
    Streaming tables are tied to their checkpoints and are not published. The branch is kept either
    way, so a rejected load can be inspected.
    """
    if branch.branch == MAIN_BRANCH:
        raise ValueError("only a work branch can be published")
    written_tables = [
        table for table in branch.written_tables() if table not in tables.LIVE
    ]
    if not written_tables:
        raise TableNotFoundError(f"branch {branch.branch} has written no table")
    audits = {
        table: audit_table(branch, table)
        for table in written_tables
        if table in tables.MEDALLION
    }
    if failed_audits := {
        str(table): result for table, result in audits.items() if not result.passed
    }:
        log.warning("branch %s is not published: %s", branch.branch, failed_audits)
        return audits
    for table in written_tables:
        branch.main.commit(
            table, replace(branch.version(table), n_rows=branch.count(table))
        )
    return audits
