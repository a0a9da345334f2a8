"""Apply each account's payments to its debts, in order.

A payment is accepted or rejected in full, so its result depends on all earlier payments: against a balance of 1000,
payments of 300, 800 and 400 are accepted, rejected and accepted. A running sum alone cannot express this, so three
exact strategies alternate:

* A sequential fold processes the first ``FOLD_LENGTH`` payments of each account, which fully covers typical accounts.
  An account with more payments is never collected into a single task.
* A distributed running sum resolves an account's payments until its balance has at least halved, which can happen
  only about sixty times per receivable.
* A sorted merge of the running sums of payments and debts resolves payments across any number of receivables, up to
  the first payment that could fit one of them but exceeds the balance of the one it is matched to.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    element_at,
    expr,
    get,
    isnotnull,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from claimloom.functions.columns import is_true
from claimloom.functions.money import money, coalesce_amount, total
from claimloom.operators.joins import lookup_join
from claimloom.operators.ordering import running_totals
from claimloom.sources.scratch import checkpoint, checkpoint_with_metric, materialize
from claimloom.sources.tables import RECEIVABLE_KEY, RECOVERY_PAYMENTS

# Up to this rank, Spark applies the window group limit both before and after the shuffle.
FOLD_LENGTH = 1000
# Length multiplier for later folds, which handle only the few accounts that neither speculative pass resolves.
_LATER_FOLDS = 16

ACCOUNT = ["clcl_id", "prpr_id"]
DEBT = [*RECEIVABLE_KEY, "acpr_orig_amt", "acpr_net_amt", "acpr_recov_amt"]
# A resolved payment includes its matched receivable, if any, and that receivable's balance before the payment.
DECIDED = [*RECOVERY_PAYMENTS.columns, "debt", "owed"]


def apply_account_payments(
    payments: DataFrame, debts: DataFrame, order: Sequence[str], fold_length: int
) -> DataFrame:
    """Return payments with the ``DECIDED`` columns. Each debt has the ``DEBT`` columns and belongs to one ``ACCOUNT``."""
    batches = _decide_payments(
        payments, _filter_debts_with_payments(debts, payments), order, fold_length
    )
    return reduce(DataFrame.unionByName, (batch.select(*DECIDED) for batch in batches))


def is_within_balance() -> Column:
    return is_true(col("recov_amt") <= col("owed"))


def balances_after_payment(amount: Column) -> dict[str, Column]:
    return {
        "acpr_net_amt": money(col("acpr_net_amt") - amount),
        "acpr_recov_amt": money(coalesce_amount("acpr_recov_amt") + amount),
    }


def _decide_payments(
    pending: DataFrame, debts: DataFrame, order: Sequence[str], fold_length: int
) -> Iterator[DataFrame]:
    """Alternate between the strategies until no payment is pending, yielding the payments resolved by each pass."""
    fold_df = _fold_first_payments(pending, debts, order, fold_length)
    length = fold_length
    while True:
        is_at_limit = col("turn") == length - 1
        folded, num_accounts_at_limit = checkpoint_with_metric(
            fold_df, count_if(is_at_limit)
        )
        yield folded
        if not num_accounts_at_limit:
            return
        # Filter to the few skewed accounts first, so later steps do not shuffle the other accounts' payments.
        skewed_keys = materialize(folded.filter(is_at_limit).select(*ACCOUNT))
        pending, debts, folded = (
            lookup_join(df, skewed_keys, ACCOUNT, "left_semi")
            for df in (pending, debts, folded)
        )
        pending = checkpoint(
            pending.join(folded.select("payment_id"), "payment_id", "left_anti")
        )
        debts = _remaining_debts(debts, folded, pending)

        for strategy in (_speculate_until_balance_halved, _speculate_across_debts):
            if (
                strategy is _speculate_across_debts
                and debts.groupBy(*ACCOUNT).count().filter("count > 1").isEmpty()
            ):
                break
            tentative, num_unresolved = checkpoint_with_metric(
                strategy(pending, debts, order), count_if("doubtful")
            )
            resolved = tentative.filter("NOT doubtful")
            yield resolved
            if not num_unresolved:
                return
            pending = tentative.filter("doubtful").select(*RECOVERY_PAYMENTS.columns)
            debts = _remaining_debts(debts, resolved, pending)

        length = _LATER_FOLDS * fold_length
        fold_inputs = _limit_per_account(pending, order, length), _limit_per_account(
            debts, RECEIVABLE_KEY, length
        )
        fold_df = _fold_first_payments(*fold_inputs, order, length)


def _limit_per_account(rows: DataFrame, order: Sequence[str], length: int) -> DataFrame:
    return (
        running_totals(rows, ACCOUNT, order, {"_nth": lit(1)})
        .filter(col("_nth") <= length)
        .drop("_nth")
    )


def _filter_debts_with_payments(debts: DataFrame, payments: DataFrame) -> DataFrame:
    return lookup_join(
        debts, payments.select(*ACCOUNT).distinct(), ACCOUNT, "left_semi"
    )


def _collect_first_n_per_account(
    rows: DataFrame, order: Sequence[str], length: int, name: str
) -> DataFrame:
    """Collect the first ``length`` rows of each account into a sorted array."""
    rank = row_number().over(Window.partitionBy(*ACCOUNT).orderBy(*order))
    row_struct = struct(
        *order, *(column for column in rows.columns if column not in (*order, *ACCOUNT))
    )
    first_rows = rows.withColumn("_rank", rank).filter(col("_rank") <= length)
    return first_rows.groupBy(*ACCOUNT).agg(
        sort_array(collect_list(row_struct)).alias(name)
    )


def _fold_first_payments(
    pending: DataFrame, debts: DataFrame, order: Sequence[str], length: int
) -> DataFrame:
    """Resolve the first ``length`` payments of each account. These can affect at most ``length`` receivables."""
    accounts = _collect_first_n_per_account(pending, order, length, "payments").join(
        _collect_first_n_per_account(debts, RECEIVABLE_KEY, length, "debts"),
        ACCOUNT,
        "left",
    )

    def build_state(debt_index: Column, owed: Column | None = None) -> Column:
        owed = get("debts", debt_index)["acpr_net_amt"] if owed is None else money(owed)
        return struct(debt_index.alias("debt_no"), owed.alias("owed"))

    def apply_payment(states: Column, amount: Column) -> Column:
        state = element_at(states, -1)
        debt_index, owed = state["debt_no"], state["owed"]
        next_state = when(amount == owed, build_state(debt_index + 1)).when(
            amount < owed, build_state(debt_index, owed - amount)
        )
        return concat(states, array(next_state.otherwise(state)))

    return (
        accounts.withColumn(
            "states",
            aggregate("payments.recov_amt", array(build_state(lit(0))), apply_payment),
        )
        .select(
            *ACCOUNT,
            "debts",
            posexplode(arrays_zip("payments", "states")).alias("turn", "step"),
        )
        .filter(isnotnull("step.payments"))
        .select(
            *ACCOUNT,
            "turn",
            "step.payments.*",
            get("debts", col("step.states.debt_no")).alias("debt"),
            "step.states.owed",
        )
    )


def _speculate_until_balance_halved(
    pending: DataFrame, debts: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Resolve each account's payments until its balance has at least halved, and flag the rest as ``doubtful``.

    A payment is small if it is at most half the balance. Assume small payments are accepted and all others rejected;
    a running sum then gives the amount owed at each payment. This holds up to the first payment that settles the debt
    or violates the assumption: a large payment within the remaining balance, or a small one that exceeds it.
    """
    current_debt = debts.groupBy(*ACCOUNT).agg(F.min(struct(*DEBT)).alias("debt"))
    amount = col("recov_amt")
    balance = col("debt.acpr_net_amt")
    owed = col("owed")
    is_small = is_true(amount * 2 <= balance)
    assumed_paid = when(is_small, amount).otherwise(0)
    payment_totals = running_totals(
        lookup_join(pending, current_debt, ACCOUNT),
        ACCOUNT,
        order,
        {"_paid": assumed_paid},
    )
    tentative = checkpoint(
        payment_totals.withColumn("owed", balance - col("_paid") + assumed_paid)
    )
    return _flag_doubtful_after(
        when(is_small, amount >= owed).otherwise(amount <= owed), tentative, order
    )


def _speculate_across_debts(
    pending: DataFrame, debts: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Resolve each account's payments up to the first unexpected rejection, and flag the rest as ``doubtful``.

    Assume every payment is accepted unless it exceeds the account's largest debt. Running sums then give each payment
    and each debt a cumulative amount range. Merging payment start offsets with debt end offsets gives the number of
    debts settled before each payment. A debt with no positive balance is never settled, so later debts are unreachable.
    """
    amount = col("recov_amt")
    balance = col("acpr_net_amt")
    has_balance = is_true(balance > 0)
    sum_exprs = {
        "debt_no": lit(1),
        "owing": has_balance.cast("int"),
        "end": when(has_balance, balance).otherwise(0),
    }
    debt_totals = running_totals(debts, ACCOUNT, RECEIVABLE_KEY, sum_exprs).withColumn(
        "settles", has_balance.cast("int")
    )
    reachable = debt_totals.filter("owing - settles = debt_no - 1")
    reachable = checkpoint(
        reachable.select(
            *ACCOUNT, "debt_no", "end", "settles", struct(*DEBT).alias("debt")
        )
    )

    with_max_debt = lookup_join(
        pending, debts.groupBy(*ACCOUNT).agg(F.max(balance).alias("largest")), ACCOUNT
    )
    assumed_accepted = is_true(amount <= col("largest"))
    assumed_paid = when(assumed_accepted, amount).otherwise(0)
    payment_totals = running_totals(
        with_max_debt, ACCOUNT, order, {"mark": assumed_paid}
    )
    payment_starts = payment_totals.withColumns(
        {"mark": col("mark") - assumed_paid, "settles": lit(0)}
    )
    debt_ends = reachable.filter("settles = 1").select(
        *ACCOUNT, col("end").alias("mark"), "settles"
    )
    merged = running_totals(
        payment_starts.unionByName(debt_ends, allowMissingColumns=True),
        ACCOUNT,
        ["mark", desc("settles"), "payment_id"],
        {"debt_no": col("settles")},
    )
    matched = (
        merged.filter("settles = 0")
        .drop("settles")
        .withColumn("debt_no", col("debt_no") + 1)
    )
    owed = expr("if(settles = 1, end - mark, debt.acpr_net_amt)")
    tentative = checkpoint(
        lookup_join(matched, reachable, [*ACCOUNT, "debt_no"]).withColumn("owed", owed)
    )
    return _flag_doubtful_after(
        (col("settles") == 1) & assumed_accepted & ~is_within_balance(),
        tentative,
        order,
    )


def _flag_doubtful_after(
    is_cutoff: Column, tentative: DataFrame, order: Sequence[str]
) -> DataFrame:
    sort_key = struct(*order)
    cutoffs = (
        tentative.filter(is_cutoff)
        .groupBy(*ACCOUNT)
        .agg(F.min(sort_key).alias("_turn"))
    )
    result_cols = {"owed": money("owed"), "doubtful": is_true(sort_key > col("_turn"))}
    return (
        lookup_join(tentative, cutoffs, ACCOUNT)
        .withColumns(result_cols)
        .select(*DECIDED, "doubtful")
    )


def _remaining_debts(
    debts: DataFrame, resolved: DataFrame, pending: DataFrame
) -> DataFrame:
    """Return the debts outstanding after the ``resolved`` payments, for accounts with ``pending`` payments."""
    accepted = resolved.filter(is_within_balance()).select("debt.*", "recov_amt")
    paid_totals = accepted.groupBy(*RECEIVABLE_KEY).agg(
        total("recov_amt").alias("_paid")
    )
    debts = _filter_debts_with_payments(debts, pending).join(
        paid_totals, list(RECEIVABLE_KEY), "left"
    )
    unsettled = debts.filter(~is_true(col("_paid") == col("acpr_net_amt")))
    return checkpoint(
        unsettled.withColumns(balances_after_payment(coalesce_amount("_paid"))).drop(
            "_paid"
        )
    )
