"""Predict which receivables will be repaid in full."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, log1p, when

from claimloom.codes import Network, ProviderClass, ReceivableType, SubType
from claimloom.functions.dates import moment
from claimloom.functions.money import coalesce_amount
from claimloom.functions.receivables import is_collectable_type, is_not_void
from claimloom.functions.text import known_or_other
from claimloom.models.risk import RiskModel, evaluate_auc
from claimloom.models.store import ModelFolder
from claimloom.operators.collection import classify_providers
from claimloom.rules import STANDARD_RULES, Rules
from claimloom.sources.scratch import checkpoint
from claimloom.sources.tables import RECEIVABLE_KEY

REPAYMENT_MODEL = RiskModel(
    key=RECEIVABLE_KEY,
    stratum="kind",
    categories=("prpr_id",),
    measurements=("log_amount", "hospital", "out_of_network", "va", "gets_letters"),
)


def build_receivable_examples(
    receivables: DataFrame,
    claims: DataFrame,
    providers: DataFrame,
    mature_before: datetime,
    rules: Rules = STANDARD_RULES,
    warnings: DataFrame | None = None,
) -> DataFrame:
    """Build features for non-void receivables as of creation. Only those created before ``mature_before`` are labelled."""
    amount = col("acpr_orig_amt")
    debts = receivables.filter(is_not_void() & (amount > 0)).dropna(
        subset="acpr_create_dt"
    )
    is_repaid = (coalesce_amount("acpr_recov_amt") >= amount).cast("int")
    debts = debts.withColumnRenamed("acpr_payee_id", "prpr_id")
    return classify_providers(debts, claims, providers, rules, warnings).select(
        *RECEIVABLE_KEY,
        "acpr_create_dt",
        when(col("acpr_create_dt") < moment(mature_before), is_repaid).alias("label"),
        known_or_other(
            "acpr_type", (ReceivableType.WHOLE_CHARGE, ReceivableType.REDUCTION)
        ).alias("kind"),
        "prpr_id",
        log1p(amount).alias("log_amount"),
        (col("acpr_sub_type") == SubType.HOSPITAL).alias("hospital"),
        (col("clcl_ntwk_ind") == Network.OUT).alias("out_of_network"),
        (col("provider_type") == ProviderClass.VA).alias("va"),
        (is_collectable_type(rules) & (amount >= rules.collection_minimum)).alias(
            "gets_letters"
        ),
    )


def predict_repayment_likelihood(
    examples: DataFrame, train_before: datetime, folder: ModelFolder
) -> DataFrame:
    """Train on labelled examples created before ``train_before`` and score the rest with the saved model.

    ``examples`` is the output of ``build_receivable_examples``.
    """
    examples = checkpoint(examples)
    is_train = isnotnull("label") & (col("acpr_create_dt") < moment(train_before))
    folder.train_once(
        lambda: REPAYMENT_MODEL.train(examples.filter(is_train), folder),
        train_before=train_before,
    )
    scored = REPAYMENT_MODEL.score(examples.filter(~is_train), folder)
    scored = checkpoint(
        scored.select(*RECEIVABLE_KEY, "label", "probability", "stratum_rate")
    )
    folder.report_quality(evaluate_auc(scored))
    return scored.select(
        *RECEIVABLE_KEY, "label", col("probability").alias("repay_probability")
    )
