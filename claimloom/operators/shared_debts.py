"""Apply repayments to debts shared by several accounts.

A payment goes to its account's first unsettled debt in key order. A debt therefore receives exactly the payments its
accounts make after their preceding debts are settled, and can be processed once those debts have been. Debts are
processed iteratively on that basis. A debt's account group is the set of accounts paying towards it. A debt is ready
if all preceding debts of those accounts have the same group; the group is then treated as a single account,
regardless of its number of payments.

Unshared debts are all ready in the first iteration. Another iteration is needed each time payments could settle a
debt and carry over to a debt with a different account group.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from claimloom.functions.columns import is_true
from claimloom.operators.accounts import ACCOUNT, DEBT, DECIDED, apply_account_payments
from claimloom.operators.joins import lookup_join
from claimloom.sources.scratch import materialize, materialize_with_metric
from claimloom.sources.tables import RECEIVABLE_KEY, RECOVERY_PAYMENTS


def apply_shared_account_payments(
    payments: DataFrame, debts: DataFrame, order: Sequence[str], fold_length: int
) -> DataFrame:
    """Like ``apply_account_payments``, but ``debts`` has one row per debt and linked account."""
    results = []
    pending = payments
    is_deferred = expr("debt IS NULL AND has_more")
    while True:
        flagged_debts = materialize(_mark_ready(_reachable_debts(debts, pending)))
        routes = flagged_debts.groupBy(*ACCOUNT).agg(
            F.min(when(col("ready"), col("leader"))).alias("leader"),
            bool_or(~col("ready")).alias("has_more"),
        )
        # An account whose first debt is not ready is not pooled. It matches no debt, so all its payments are deferred.
        routed = lookup_join(pending, routes, ACCOUNT).fillna(False, "has_more")
        pooled = routed.withColumn("clcl_id", coalesce("leader", "clcl_id")).select(
            *RECOVERY_PAYMENTS.columns
        )
        ready_debts = flagged_debts.filter("ready AND clcl_id = leader").select(
            *ACCOUNT, *DEBT
        )
        processed = apply_account_payments(
            pooled, ready_debts, order, fold_length
        ).drop("clcl_id")
        processed = processed.join(
            routed.select("payment_id", "clcl_id", "has_more"), "payment_id"
        )
        processed, deferred_count = materialize_with_metric(
            processed, count_if(is_deferred)
        )
        results.append(processed.filter(~is_deferred).select(*DECIDED))
        if not deferred_count:
            return reduce(DataFrame.unionByName, results)
        pending = processed.filter(is_deferred).select(*RECOVERY_PAYMENTS.columns)
        debts = flagged_debts.filter("NOT ready").select(*ACCOUNT, *DEBT)


def _reachable_debts(debts: DataFrame, pending: DataFrame) -> DataFrame:
    """Return each paying account's debts, up to and including the first its group's total payments cannot settle."""
    debt_key = struct(*RECEIVABLE_KEY)
    net_amount = col("acpr_net_amt")
    candidates = lookup_join(
        debts,
        pending.groupBy(*ACCOUNT).agg(F.sum("recov_amt").alias("offer")),
        ACCOUNT,
        "inner",
    )
    group_totals = candidates.groupBy(*RECEIVABLE_KEY).agg(F.sum("offer").alias("pot"))
    blocking_debts = lookup_join(
        candidates, group_totals, RECEIVABLE_KEY, "inner"
    ).filter(~is_true((net_amount > 0) & (net_amount <= col("pot"))))
    cutoffs = blocking_debts.groupBy(*ACCOUNT).agg(F.min(debt_key).alias("last"))
    return materialize(
        lookup_join(candidates, cutoffs, ACCOUNT)
        .filter(~is_true(debt_key > col("last")))
        .select(*ACCOUNT, *DEBT)
    )


def _mark_ready(debts: DataFrame) -> DataFrame:
    """Add the ``ready`` flag and ``leader``, the lowest claim id in the debt's account group."""
    debt_key = struct(*RECEIVABLE_KEY)
    group_fingerprint = struct(
        F.min("clcl_id").alias("leader"), count("*"), bit_xor(xxhash64("clcl_id"))
    )
    debts_with_group = lookup_join(
        debts,
        debts.groupBy(*RECEIVABLE_KEY).agg(group_fingerprint.alias("circle")),
        RECEIVABLE_KEY,
        "inner",
    )
    second_group_starts = (
        debts_with_group.groupBy(*ACCOUNT, "circle")
        .agg(F.min(debt_key).alias("begins"))
        .withColumn(
            "nth", row_number().over(Window.partitionBy(*ACCOUNT).orderBy("begins"))
        )
        .filter("nth = 2")
        .select(*ACCOUNT, "begins")
    )
    deferred_debts = lookup_join(debts, second_group_starts, ACCOUNT, "inner").filter(
        debt_key >= col("begins")
    )
    flagged_debts = lookup_join(
        debts_with_group,
        deferred_debts.select(*RECEIVABLE_KEY, lit(False).alias("ready")).distinct(),
        RECEIVABLE_KEY,
    )
    return flagged_debts.fillna(True, "ready").select(
        *ACCOUNT, *DEBT, "circle.leader", "ready"
    )
