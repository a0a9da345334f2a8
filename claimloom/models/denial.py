"""Predict which claims will be denied (zero-paid)."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, log1p

from claimloom.codes import ClaimStatus, Network, SubType
from claimloom.functions.columns import is_true, translate_code
from claimloom.functions.dates import days_between, moment
from claimloom.functions.money import coalesce_amount
from claimloom.functions.text import known_or_other
from claimloom.models.risk import RiskModel, evaluate_auc
from claimloom.models.store import ModelFolder
from claimloom.sources.scratch import checkpoint

LABELS = {ClaimStatus.ZERO_PAID: 1, ClaimStatus.PAID: 0}
# Common timely filing limits, in days from the date of service.
FILING_LIMITS = (30, 60, 90, 180)

DENIAL_MODEL = RiskModel(
    key=("clcl_id",),
    stratum="network",
    categories=("prpr_id",),
    measurements=(
        "hospital",
        "no_charge",
        "log_charge",
        *(f"filed_after_{days}" for days in FILING_LIMITS),
    ),
    detail_categories=("proc_cd", "diag_cd"),
)


def build_claim_features(claims: DataFrame) -> DataFrame:
    """Build features for the claims in core, using only information available when a claim is received."""
    charge = coalesce_amount("clcl_tot_chg")
    filing_lag = days_between("clcl_high_svc_dt", "clcl_input_dt")
    return claims.filter(col("clcl_cur_sts").isin(ClaimStatus.UNPAID, *LABELS)).select(
        "clcl_id",
        "clcl_input_dt",
        translate_code("clcl_cur_sts", LABELS).alias("label"),
        known_or_other("clcl_ntwk_ind", Network.ALL).alias("network"),
        *DENIAL_MODEL.categories,
        (col("clcl_sub_type") == SubType.HOSPITAL).alias("hospital"),
        (charge == 0).alias("no_charge"),
        log1p(F.abs(charge)).alias("log_charge"),
        *((filing_lag > days).alias(f"filed_after_{days}") for days in FILING_LIMITS),
    )


def denial_risk(
    claims: DataFrame,
    claim_lines: DataFrame,
    train_before: datetime,
    folder: ModelFolder,
) -> DataFrame:
    """Train on paid and zero-paid claims entered before ``train_before``, then score the rest with the saved model.

    Procedure and diagnosis codes from all claim lines are used as features.
    """
    features = checkpoint(build_claim_features(claims))
    is_training = is_true(
        isnotnull("label") & (col("clcl_input_dt") < moment(train_before))
    )
    training_data = features.filter(is_training)
    folder.train_once(
        lambda: DENIAL_MODEL.train(training_data, folder, claim_lines),
        train_before=train_before,
    )
    scored = DENIAL_MODEL.score(features.filter(~is_training), folder, claim_lines)
    scored = checkpoint(
        scored.select("clcl_id", "label", "probability", "stratum_rate")
    )
    folder.report_quality(evaluate_auc(scored))
    return scored.select(
        "clcl_id", "label", col("probability").alias("denial_probability")
    )
