"""Predict the allowed amount of a claim line.

The model is a fee schedule: the median allowed-to-charge ratio per procedure, in and out of network. The median is
used because it minimises absolute error. It is computed exactly over ratios quantised to 0.01%, so even the most
frequent procedure is reduced to a small histogram before any shuffle.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    grouping_id,
    isnotnull,
    least,
    lit,
    when,
)
from pyspark.sql.types import DoubleType

from claimloom.codes import ClaimStatus, Network
from claimloom.functions.columns import is_true
from claimloom.functions.dates import moment
from claimloom.functions.money import safe_ratio
from claimloom.models.store import ModelFolder
from claimloom.operators.joins import lookup_join
from claimloom.sources.tables import FLAG, INT, LINE_KEY, TEXT, Table

# ``level`` is the rollup grouping ID: 0 for a procedure rate, 1 for an in- or out-of-network rate, 3 for overall.
SCHEDULE = Table(
    "schedule",
    dict(
        level=INT,
        out_of_network=FLAG,
        proc_cd=TEXT,
        allowed_share=DoubleType(),
        mean_share=DoubleType(),
    ),
)
# Procedures with fewer lines than this fall back to the network-level rate.
MIN_LINES = 3

_QUANTIZATION_STEPS = 10_000
_SCHEDULE_KEY = ["level", "out_of_network", "proc_cd"]


def train_schedule(lines: DataFrame, folder: ModelFolder) -> None:
    """Fit the fee schedule on priced lines with a positive charge and save it."""
    allowed_ratio = greatest(
        lit(0.0), least(lit(1.0), safe_ratio("cdml_allow", "cdml_chg_amt"))
    )
    sums = [F.sum(name).alias(name) for name in ("lines", "cdml_allow", "cdml_chg_amt")]
    histogram = (
        lines.withColumn("lines", lit(1))
        .groupBy(
            F.round(allowed_ratio * _QUANTIZATION_STEPS).alias("step"),
            _is_out_of_network().alias("out_of_network"),
            "proc_cd",
        )
        .agg(*sums)
        .rollup("step", "out_of_network", "proc_cd")
        .agg(grouping_id().cast("int").alias("level"), *sums)
        .dropna(subset="step")
    )
    window = Window.partitionBy(*_SCHEDULE_KEY)
    in_upper_half = F.sum("lines").over(window.orderBy("step")) * 2 >= F.sum(
        "lines"
    ).over(window)
    schedule = (
        histogram.withColumn("upper_step", when(in_upper_half, col("step")))
        .groupBy(*_SCHEDULE_KEY)
        .agg((F.min("upper_step") / _QUANTIZATION_STEPS).alias("allowed_share"), *sums)
        .filter((col("level") > 0) | (col("lines") >= MIN_LINES))
        .withColumn("mean_share", safe_ratio("cdml_allow", "cdml_chg_amt"))
    )
    folder.save_table(SCHEDULE, schedule)


def predict_allowed(lines: DataFrame, folder: ModelFolder) -> DataFrame:
    """Add ``predicted_allow`` from the saved schedule, and ``flat_allow``, a baseline using one rate for all lines."""
    schedule = folder.load_table(SCHEDULE)
    # Collects at most three rows: in network, out of network and overall. If there are none, predict the full charge.
    fallback_rates = {
        rate["out_of_network"]: rate for rate in schedule.filter("level > 0").collect()
    }
    overall = fallback_rates.get(None, {"allowed_share": 1.0, "mean_share": 1.0})
    out_rate, in_rate = (
        fallback_rates.get(out_of_network, overall)["allowed_share"]
        for out_of_network in (True, False)
    )

    procedure_rates = schedule.filter("level = 0").select(
        "out_of_network", "proc_cd", "allowed_share"
    )
    with_rates = lookup_join(
        lines.withColumn("out_of_network", _is_out_of_network()),
        procedure_rates,
        ["out_of_network", "proc_cd"],
    )
    rate = coalesce(
        "allowed_share", when(col("out_of_network"), out_rate).otherwise(in_rate)
    )
    charge = col("cdml_chg_amt").cast("double")
    return with_rates.withColumns(
        {"predicted_allow": charge * rate, "flat_allow": charge * overall["mean_share"]}
    )


def allowed_amounts(
    claim_lines: DataFrame, train_before: datetime, folder: ModelFolder
) -> DataFrame:
    """Train on paid lines entered before ``train_before``, then score the remaining paid and all unpaid lines."""
    status = col("cdml_cur_sts")
    lines = claim_lines.filter(
        (col("cdml_chg_amt") > 0) & status.isin(ClaimStatus.UNPAID, ClaimStatus.PAID)
    )
    lines = lines.withColumn(
        "actual_allow", when(status == ClaimStatus.PAID, col("cdml_allow"))
    )
    is_training = is_true(
        isnotnull("actual_allow") & (col("cdml_input_dt") < moment(train_before))
    )
    folder.train_once(
        lambda: train_schedule(lines.filter(is_training), folder),
        train_before=train_before,
    )

    predictions = predict_allowed(lines.filter(~is_training), folder)
    metrics = predictions.agg(
        count("actual_allow").alias("labelled_rows"),
        avg(F.abs(col("predicted_allow") - col("actual_allow"))).alias(
            "mean_absolute_error"
        ),
        avg(F.abs(col("flat_allow") - col("actual_allow"))).alias(
            "baseline_mean_absolute_error"
        ),
    )
    folder.report_quality(metrics.first().asDict())
    return predictions.select(*LINE_KEY, "actual_allow", "predicted_allow")


def _is_out_of_network() -> Column:
    return col("cdml_ntwk_ind").eqNullSafe(Network.OUT)
