"""Delete a customer's tickets from the zones and the index. Regular merges never delete rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from ticketlake.partitioning import skew_join
from ticketlake.plans.lake import Lake
from ticketlake.session import materialize, run_concurrently, create_local_df
from ticketlake.sources.tables import Table

_REPORT_SCHEMA = (
    "store string, rows_before bigint, rows_after bigint, tickets_erased bigint"
)


def erase_customer(lake: Lake, customer: str) -> DataFrame:
    """Delete the rows of ``customer`` and of any ticket ever linked to them, and return a per-store report.

    Names and ids are matched exactly; free text is not searched. Ticket ids stay in ``lake.erasures`` until all
    stores are processed, so a rerun can finish an erasure that failed after the customer's rows were deleted. The
    landing zone is not modified, and superseded versions stay on disk until a retention job removes them.
    """
    zones = {"bronze": lake.bronze, "silver": lake.silver, "gold": lake.gold}
    matches_customer = col("customer") == lit(customer)
    pending = lake.erasures.read()
    for zone in zones.values():
        pending = pending.union(
            zone.read()
            .where(matches_customer & (col("ticket_id") != ""))
            .select(pending.columns)
        )
    lake.erasures.replace(pending.distinct())
    ticket_ids = materialize(
        lake.erasures.read()
        .where(matches_customer)
        .selectExpr("ticket_id", "true AS _listed")
    )

    def erase_from_store(name: str, store: Table) -> tuple[str, int, int, int]:
        df, rows_before = store.read(), store.count()
        flagged = skew_join(df, ticket_ids, "ticket_id", "left")
        should_erase = coalesce(
            col("_listed"), matches_customer if name in zones else lit(None), lit(False)
        )
        rows_erased, tickets_erased = (
            flagged.where(should_erase)
            .selectExpr("count(*)", "count(DISTINCT nullif(ticket_id, ''))")
            .first()
        )
        if rows_erased:
            overwrite = store.replace if name in zones else lake.index.save
            overwrite(flagged.where(~should_erase).select(df.columns))
        return name, rows_before, store.read().count(), tickets_erased

    had_postings = lake.index.has_postings()
    stores = {**zones, "index": lake.index.chunks}
    report = run_concurrently(
        lake.spark,
        *(partial(erase_from_store, name, store) for name, store in stores.items()),
    )
    if had_postings and not lake.index.has_postings():
        lake.index.add_postings()
    lake.erasures.replace(lake.erasures.read().where(~matches_customer))
    return create_local_df(lake.spark, report, _REPORT_SCHEMA)
