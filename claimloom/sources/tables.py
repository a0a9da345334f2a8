"""Schema, key and partitioning definitions for every table.

Child records that are only used with their parent are nested in its row: a staged claim contains its patient, lines
and provider entries, a receivable its claim link and a collection case its history. Rules on a single claim or case
then need no join, and a parent and its children always stay consistent.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from claimloom.codes import ClaimStatus, LedgerReason, ReceivableStatus

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(19, 4)
PERCENT = DecimalType(5, 2)

# Text formats drop timestamp microseconds unless the format is set explicitly.
EXACT_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

Columns = Mapping[str, DataType]


def struct_type(columns: Columns) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def struct_array_type(**columns: DataType) -> ArrayType:
    return ArrayType(struct_type(columns))


class Partition(NamedTuple):
    column: str
    # SQL expression that derives the partition value when the input lacks the partition column.
    rule: str


# The state partition column and its two values. Closed rows are immutable.
ROW_STATE = "state"
OPEN = "open"
CLOSED = "closed"


def partition_by_state(open_condition: str = "true") -> Partition:
    """Partition by open or closed state. With no condition, a row stays open until a job closes it based on its parent."""
    return Partition(ROW_STATE, f"if({open_condition}, '{OPEN}', '{CLOSED}')")


def partition_by_month(time_column: str) -> Partition:
    return Partition(
        "month", f"coalesce(date_format(date({time_column}), 'yyyy-MM'), 'none')"
    )


BY_OWN_MONTH = Partition("month", "month")

# Values of the ``kind`` partition column for ledger rows and for claim-to-receivable links.
HOLDS, MONEY_POSTINGS = "holds", "money"
OWN, SHARED = "own", "shared"


def partition_by_kind(condition: str, kind: str, other_kind: str) -> Partition:
    return Partition("kind", f"if({condition}, '{kind}', '{other_kind}')")


@dataclass(frozen=True, eq=False)
class Table:
    name: str
    columns: Columns
    # Primary key columns. Required only for tables whose rows are updated.
    key: tuple[str, ...] = ()
    partition: Partition | None = None
    subpartition: Partition | None = None
    # ID column used for lookups. The innermost folder level range-partitions the table on it.
    ranged_by: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return struct_type(self.columns)

    @property
    def partitions(self) -> list[Partition]:
        return [level for level in (self.partition, self.subpartition) if level]

    @property
    def partition_columns(self) -> list[str]:
        return [level.column for level in self.partitions]

    def pick(self, *names: str) -> dict[str, DataType]:
        return {name: self.columns[name] for name in names}


RECEIVABLE_KEY = ("acpr_ref_id", "acpr_type", "acpr_sub_type")
LINE_KEY = ("clcl_id", "cdml_seq")
MAILING_COLUMNS = (
    "prpr_name",
    "prpr_add1",
    "prpr_add2",
    "prpr_city",
    "prpr_state",
    "prpr_cntry",
)

_RECEIVABLE_KEY = dict.fromkeys(RECEIVABLE_KEY, TEXT)
PATIENT = dict(meme_first_name=TEXT, meme_last_name=TEXT, mid_init=TEXT, birth_dt=DATE)
SERVICE = dict(
    cdml_chg_amt=MONEY, cdml_from_dt=DATE, cdml_to_dt=DATE, diag_cd=TEXT, proc_cd=TEXT
)
PROVIDER_ENTRY = dict(clpr_type=TEXT, clpr_tax=TEXT, clpr_npi=TEXT, clpr_state=TEXT)

# Pending input.

FEED_LINES = Table(
    "feed_lines", dict(file_id=LONG, line_no=LONG, feed=TEXT, raw_line=TEXT)
)

SUBMISSIONS = Table(
    "submissions",
    dict(
        submission_id=LONG,
        received_at=TIME,
        clcl_sub_type=TEXT,
        clcl_ntwk_ind=TEXT,
        clcl_pa_acct_no=TEXT,
        **PATIENT,
        lines=struct_array_type(**SERVICE),
        providers=struct_array_type(**PROVIDER_ENTRY),
    ),
)

PAYMENT_REQUESTS = Table(
    "payment_requests",
    dict(
        request_id=LONG,
        received_at=TIME,
        clcl_id=TEXT,
        excd_id=TEXT,
        deductions=struct_array_type(cdml_seq=INT, deduction_pcntg=PERCENT),
    ),
)

RECOVERY_PAYMENTS = Table(
    "recovery_payments",
    dict(
        payment_id=LONG, received_at=TIME, clcl_id=TEXT, prpr_id=TEXT, recov_amt=MONEY
    ),
)

ORDERS = Table("orders", dict(order_id=LONG, clcl_id=TEXT, action=TEXT))

NEW_LINKS = Table("links", dict(clcl_id=TEXT, acpr_ref_id=TEXT))

# Header fields of a staged claim that a clerk may correct. A null leaves the existing value unchanged.
CORRECTABLE_HEADER = dict(**PATIENT, meme_ck=LONG, meme_id=LONG, prpr_id=TEXT)

CORRECTIONS = Table(
    "corrections",
    dict(
        correction_id=LONG, clcl_id=TEXT, **CORRECTABLE_HEADER, cdml_seq=INT, **SERVICE
    ),
)

RELEASES = Table("releases", dict(clcl_id=TEXT))

_WARNING = dict(wmds_seq_no=TEXT, prwm_eff_dt=TIME, prwm_term_dt=TIME)

WARNING_NOTICES = Table("warning_notices", dict(prpr_id=TEXT, **_WARNING))

# Master data.

MEMBERS = Table(
    "members",
    dict(
        meme_ck=LONG,
        meme_id=LONG,
        first_name=TEXT,
        last_name=TEXT,
        mid_init=TEXT,
        birth_dt=DATE,
        meme_phone=TEXT,
    ),
)

PROVIDER_DETAILS = dict(
    prpr_id=TEXT,
    prpr_name=TEXT,
    prpr_npi=TEXT,
    mctn_id=TEXT,
    prpr_add1=TEXT,
    prpr_add2=TEXT,
    prpr_city=TEXT,
    prpr_state=TEXT,
    prpr_cntry=TEXT,
    prpr_term_dt=DATE,
)

PROVIDERS = Table(
    "providers", dict(**PROVIDER_DETAILS, warnings=struct_array_type(**_WARNING))
)

WARNINGS = Table("warnings", WARNING_NOTICES.columns, key=("prpr_id", "wmds_seq_no"))

PROVIDER_ID_MOVES = Table(
    "provider_id_moves", dict(run_time=TIME, old_prpr_id=TEXT, new_prpr_id=TEXT)
)

QUARANTINE = Table(
    "quarantined_feed_lines",
    dict(**FEED_LINES.columns, problem=TEXT, run_time=TIME),
    key=("run_time", "file_id", "line_no"),
    partition=partition_by_month("run_time"),
)

# Core.

CLAIMS = Table(
    "claims",
    dict(
        clcl_id=TEXT,
        meme_ck=LONG,
        meme_id=LONG,
        clcl_sub_type=TEXT,
        clcl_tot_chg=MONEY,
        clcl_tot_payable=MONEY,
        clcl_ntwk_ind=TEXT,
        prpr_id=TEXT,
        clcl_cur_sts=TEXT,
        clcl_low_svc_dt=DATE,
        clcl_high_svc_dt=DATE,
        clcl_pa_acct_no=TEXT,
        clcl_input_dt=TIME,
    ),
    key=("clcl_id",),
    partition=partition_by_state(
        f"clcl_cur_sts = '{ClaimStatus.UNPAID}' OR clcl_cur_sts IS NULL"
    ),
    ranged_by="clcl_id",
)

CLAIM_LINES = Table(
    "claim_lines",
    dict(
        clcl_id=TEXT,
        cdml_seq=INT,
        cdml_sub_type=TEXT,
        cdml_chg_amt=MONEY,
        cdml_ntwk_ind=TEXT,
        cdml_from_dt=DATE,
        cdml_to_dt=DATE,
        cdml_allow=MONEY,
        cdml_disallow=MONEY,
        cdml_disallow_excd=TEXT,
        diag_cd=TEXT,
        proc_cd=TEXT,
        prpr_id=TEXT,
        cdml_cur_sts=TEXT,
        cdml_input_dt=TIME,
    ),
    key=LINE_KEY,
    partition=partition_by_state(),
    ranged_by="clcl_id",
)

RECEIVABLES = Table(
    "receivables",
    dict(
        **_RECEIVABLE_KEY,
        acpr_create_dt=TIME,
        acpr_payee_id=TEXT,
        acpr_sts=TEXT,
        acpr_orig_amt=MONEY,
        acpr_net_amt=MONEY,
        acpr_recov_amt=MONEY,
        acpr_woff_amt=MONEY,
        excd_id=TEXT,
        clcl_id=TEXT,
        clov_amt=MONEY,
    ),
    key=RECEIVABLE_KEY,
    partition=partition_by_state(f"acpr_sts = '{ReceivableStatus.ACTIVE}'"),
    ranged_by="acpr_ref_id",
)

LINKS = Table(
    "receivable_links",
    dict(**NEW_LINKS.columns, shared=FLAG),
    key=tuple(NEW_LINKS.columns),
    partition=partition_by_kind("shared", SHARED, OWN),
    ranged_by="clcl_id",
)

LEDGER = Table(
    "receivable_ledger",
    dict(
        **_RECEIVABLE_KEY,
        acrh_create_dt=TIME,
        acrh_event_type=TEXT,
        acrh_amt=MONEY,
        acrh_mctr_rsn=TEXT,
    ),
    partition=partition_by_kind(
        f"trim(acrh_mctr_rsn) IN ('{LedgerReason.HOLD}', '{LedgerReason.HOLD_ENDED}')",
        HOLDS,
        MONEY_POSTINGS,
    ),
    subpartition=partition_by_month("acrh_create_dt"),
)

CASES = Table(
    "collection_cases",
    dict(
        **_RECEIVABLE_KEY,
        acpr_create_dt=TIME,
        status=TEXT,
        updt_dtm=TIME,
        last_ltr_dt=TIME,
        acpr_net_amt=MONEY,
        history=struct_array_type(status=TEXT, updt_dtm=TIME),
    ),
    key=RECEIVABLE_KEY,
    partition=partition_by_state(),
    ranged_by="acpr_ref_id",
)

# Staging.

STAGED_HEADER = {
    name: data_type
    for name, data_type in CLAIMS.columns.items()
    if name != "clcl_tot_payable"
}

STAGED_CLAIMS = Table(
    "staged_claims",
    dict(
        **STAGED_HEADER,
        **PATIENT,
        lines=struct_array_type(**SERVICE, cdml_cur_sts=TEXT),
        providers=struct_array_type(**PROVIDER_ENTRY),
        reject_reasons=ArrayType(TEXT),
    ),
    key=("clcl_id",),
    partition=partition_by_state(),
    ranged_by="clcl_id",
)

# Claims as originally ingested, flattened into four tables. Unlike staging, these are never purged.

INTAKE_HEADERS = Table("intake_headers", dict(submission_id=LONG, **STAGED_HEADER))

INTAKE_LINES = Table(
    "intake_lines",
    dict(
        submission_id=LONG,
        **CLAIM_LINES.pick("cdml_seq", "clcl_id", "cdml_sub_type", "cdml_ntwk_ind"),
        **SERVICE,
        **CLAIM_LINES.pick("cdml_cur_sts", "cdml_input_dt"),
    ),
)

INTAKE_PROVIDERS = Table(
    "intake_providers",
    dict(
        submission_id=LONG, entry_no=INT, clcl_id=TEXT, **PROVIDER_ENTRY, clpr_dt=TIME
    ),
)

INTAKE_PATIENTS = Table(
    "intake_patients", dict(submission_id=LONG, clcl_id=TEXT, **PATIENT)
)

REJECTS = Table(
    "rejects",
    dict(
        **CLAIMS.pick(
            "clcl_id",
            "clcl_cur_sts",
            "meme_ck",
            "clcl_sub_type",
            "clcl_tot_chg",
            "prpr_id",
            "clcl_pa_acct_no",
        ),
        rjct_reas=TEXT,
        backfilled=FLAG,
        updt_dtm=TIME,
    ),
    partition=partition_by_month("updt_dtm"),
)

# The outcome of each call. For idempotency, a call whose ID is recorded here is never reprocessed.

SUBMISSION_OUTCOMES = Table(
    "submission_outcomes",
    dict(
        submission_id=LONG,
        **CLAIMS.pick(
            "clcl_id", "clcl_cur_sts", "meme_ck", "meme_id", "prpr_id", "clcl_tot_chg"
        ),
        rjct_reas=TEXT,
    ),
    key=("clcl_id",),
    partition=partition_by_state(
        f"clcl_cur_sts IN ('{ClaimStatus.SUBMITTED}', '{ClaimStatus.ERRORED}')"
    ),
    ranged_by="submission_id",
)

SHORT_CLAIM_IDS = Table(
    "short_claim_ids", dict(submission_id=LONG, seq_no=INT, clcl_id=TEXT, reused=FLAG)
)

PAYMENT_OUTCOMES = Table(
    "payment_outcomes",
    dict(
        request_id=LONG,
        clcl_id=TEXT,
        outcome=TEXT,
        total_allowed=MONEY,
        total_disallowed=MONEY,
        clcl_tot_payable=MONEY,
        acpr_type=TEXT,
        clcl_cur_sts=TEXT,
    ),
    ranged_by="request_id",
)

RECOVERY_OUTCOMES = Table(
    "recovery_outcomes",
    dict(
        **RECOVERY_PAYMENTS.columns,
        error_code=INT,
        **_RECEIVABLE_KEY,
        acpr_orig_amt=MONEY,
        total_recovered_amt=MONEY,
        remaining_net_amt=MONEY,
        acpr_status=TEXT,
    ),
    ranged_by="payment_id",
)

ORDER_OUTCOMES = Table(
    "order_outcomes",
    dict(**ORDERS.columns, **_RECEIVABLE_KEY, outcome=TEXT),
    ranged_by="order_id",
)

CORRECTION_OUTCOMES = Table(
    "correction_outcomes",
    dict(**CORRECTIONS.columns, outcome=TEXT),
    ranged_by="correction_id",
)

# Reports and other user-facing output.

KEY_BREACHES = Table(
    "key_breaches",
    dict(
        run_time=TIME,
        table_name=TEXT,
        column_name=TEXT,
        rule=TEXT,
        row_key=TEXT,
        row_count=LONG,
    ),
)

OFFSETS = Table(
    "offsets",
    dict(
        clcl_id=TEXT,
        **_RECEIVABLE_KEY,
        prpr_id=TEXT,
        offset_amt=MONEY,
        remaining_payable_amt=MONEY,
        remaining_net_amt=MONEY,
        acpr_sts=TEXT,
    ),
)

RECEIVABLE_CONFLICTS = Table("receivable_conflicts", RECEIVABLES.columns)

LETTER = dict(
    **CASES.pick(*RECEIVABLE_KEY, "acpr_create_dt", "acpr_net_amt"),
    clcl_id=TEXT,
    clcl_sub_type=TEXT,
    **PROVIDERS.pick("prpr_id", *MAILING_COLUMNS),
    last_ltr_dt=TIME,
    provider_type=TEXT,
    letter_type=TEXT,
)

LETTERS = Table(
    "letters", dict(run_time=TIME, **LETTER), partition=partition_by_month("run_time")
)

# Flat change feed of every event that a job appends to a case's history, for downstream consumers.
CASE_EVENTS = Table(
    "case_events",
    dict(**_RECEIVABLE_KEY, event_seq=INT, status=TEXT, updt_dtm=TIME, opens_case=FLAG),
    partition=partition_by_month("updt_dtm"),
)

WRITE_OFF = dict(
    prpr_id=TEXT,
    **RECEIVABLES.pick(*RECEIVABLE_KEY, "acpr_orig_amt", "acpr_recov_amt"),
    current_woff_amt=MONEY,
    write_off_amt=MONEY,
    provider_net_amt=MONEY,
    write_off_status=TEXT,
)

WRITE_OFF_SUMMARY = Table(
    "write_off_summary",
    dict(run_time=TIME, **WRITE_OFF),
    partition=partition_by_month("run_time"),
)

MEMBER_SKETCHES = Table(
    "member_sketches",
    dict(prpr_id=TEXT, month=TEXT, claim_count=LONG, members=BinaryType()),
    key=("prpr_id", "month"),
    partition=BY_OWN_MONTH,
)

# Audit.

_LOGGED_STEP = dict(run_id=LONG, job_id=TEXT, job_name=TEXT, step_id=INT)

STEP_LOG = Table(
    "step_log",
    dict(
        **_LOGGED_STEP, step_desc=TEXT, status=TEXT, step_dtm=TIME, rows_processed=LONG
    ),
    format="json",
    options=EXACT_TIMES,
)

ERROR_LOG = Table(
    "error_log",
    dict(
        **_LOGGED_STEP,
        user_def_msg=TEXT,
        sys_def_msg=TEXT,
        err_dtm=TIME,
        error_code=INT,
        call_id=LONG,
    ),
    format="json",
    options=EXACT_TIMES,
)

# Input files that streams skipped as unreadable. The files are left in place.
UNREADABLE_FILES = Table(
    "unreadable_files",
    dict(path=TEXT, table_name=TEXT, problem=TEXT, run_time=TIME),
    format="json",
    options=EXACT_TIMES,
)

INPUTS = (FEED_LINES, SUBMISSIONS, PAYMENT_REQUESTS, RECOVERY_PAYMENTS)
STATE = (
    MEMBERS,
    PROVIDERS,
    STAGED_CLAIMS,
    CLAIMS,
    CLAIM_LINES,
    RECEIVABLES,
    LEDGER,
    CASES,
)
