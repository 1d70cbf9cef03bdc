"""Incrementally update customer profiles from deliveries (named batches of payments)."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.joins import latest_per_key
from ledgerlens.operators.profiles import (
    merge_tallies,
    merge_totals,
    payment_totals,
    profiles_from,
    value_counts,
)
from ledgerlens.operators.transactions import valid_payments
from ledgerlens.schema import CUSTOMER, PROFILE_TYPES, to_ddl
from ledgerlens.session import run_in_parallel
from ledgerlens.sources.increments import COMPACTION_THRESHOLD, IncrementalTable

# Appended after the 28 features: the number of deliveries containing the customer, and the latest arrival time.
DELIVERY_COLUMNS = ("deliveries", "last_received")
DELIVERY_SCHEMA = "deliveries bigint, last_received timestamp"

latest_per_customer = partial(latest_per_key, keys=[CUSTOMER], order="deliveries")
_merge_totals = partial(
    merge_totals, deliveries="sum(deliveries)", last_received="max(last_received)"
)


class ProfileStore:
    """Store customer profiles and their mergeable partial aggregates under one root folder.

    Earlier deliveries are never reprocessed, and only the customers in a new delivery are rewritten.
    Late-arriving payments are aggregated by event time, and delivery order does not affect the result.
    """

    def __init__(
        self, spark: SparkSession, root: str, merge_from: int = COMPACTION_THRESHOLD
    ):
        create_table = partial(
            IncrementalTable, spark, keys=[CUSTOMER], merge_from=merge_from
        )
        self._totals = create_table(f"{root}/totals", fold=_merge_totals)
        self._tallies = create_table(f"{root}/tallies", fold=merge_tallies)
        self._profiles = create_table(
            f"{root}/profiles",
            f"{to_ddl(PROFILE_TYPES)}, {DELIVERY_SCHEMA}",
            fold=latest_per_customer,
            partitioned=False,
        )

    def apply(self, delivery: str, payments: DataFrame) -> None:
        """Merge a named delivery into the store.

        All three tables record the delivery name with its rows, so this operation is idempotent.
        An interrupted delivery must be retried before any other can be applied.
        """
        if self._profiles.has(delivery):
            return
        started_deliveries = self._totals.names() | self._tallies.names()
        if incomplete_deliveries := sorted(
            started_deliveries - self._profiles.names() - {delivery}
        ):
            raise RuntimeError(
                f"Offer the interrupted delivery again first: {', '.join(incomplete_deliveries)}"
            )

        valid_df = valid_payments(payments)
        new_totals = payment_totals(
            valid_df, deliveries="1L", last_received="max(received_at)"
        )
        run_in_parallel(
            payments.sparkSession,
            [
                partial(self._totals.add, delivery, new_totals),
                partial(self._tallies.add, delivery, value_counts(valid_df)),
            ],
        )
        affected_customers = self._totals.increment(delivery).select(CUSTOMER)
        totals = _merge_totals(self._totals.matching(affected_customers))
        partial_counts = self._tallies.matching(affected_customers, exact=False)
        self._profiles.add(
            delivery,
            profiles_from(totals, partial_counts, DELIVERY_COLUMNS, merged=False),
        )

    def changed_by(self, delivery: str) -> DataFrame:
        """Return the profiles changed by an applied delivery, as of that delivery."""
        return self._profiles.increment(delivery)

    def read(self) -> DataFrame:
        """Return each customer's current profile, with ``DELIVERY_COLUMNS`` appended."""
        return self._profiles.read()
