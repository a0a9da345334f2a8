"""End-to-end daily pipeline that runs each job in order."""

from datetime import datetime

from claimloom.plans.adjudication import clear_staging
from claimloom.plans.audit import has_finished, logged_if_failing
from claimloom.plans.collection import collect_debts, write_off_debts
from claimloom.plans.intake import take_in
from claimloom.plans.payment import pay_claims
from claimloom.plans.recovery import post_recoveries
from claimloom.rules import STANDARD_RULES, Rules
from claimloom.sources.files import read_checked_table
from claimloom.sources.tables import (
    PAYMENT_REQUESTS,
    RECOVERY_PAYMENTS,
    STAGED_CLAIMS,
    SUBMISSIONS,
)
from claimloom.sources.warehouse import Warehouse


def process_day(
    warehouse: Warehouse,
    input_folder: str,
    run_time: datetime,
    rules: Rules = STANDARD_RULES,
) -> None:
    """Run all daily jobs on the submissions, payment requests and repayments in ``input_folder``.

    Each job commits independently. After an interruption, rerun with the same ``run_time`` to resume from the first
    incomplete job.
    """
    with logged_if_failing(warehouse, "process_day", run_time):
        submissions, requests, repayments = (
            read_checked_table(warehouse.spark, input_folder, table)
            for table in (SUBMISSIONS, PAYMENT_REQUESTS, RECOVERY_PAYMENTS)
        )
    jobs = [
        (take_in, dict(submissions=submissions, into=[STAGED_CLAIMS])),
        (clear_staging, {}),
        (pay_claims, dict(requests=requests)),
        (post_recoveries, dict(payments=repayments)),
        (collect_debts, dict(rules=rules)),
        (write_off_debts, dict(rules=rules)),
    ]
    for job, job_kwargs in jobs:
        if not has_finished(warehouse, job.__name__, run_time):
            job(warehouse, run_time=run_time, **job_kwargs)
