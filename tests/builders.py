"""Test data builders. All people, providers, tax IDs and claims in the tests are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from claimloom.sources.tables import Table
from claimloom.sources.warehouse import Warehouse, replace

NOW = datetime(2026, 10, 1, 6)
BIRTH_DATE = date(1980, 5, 17)


def days_ago(days: int) -> datetime:
    return NOW - timedelta(days=days)


def amount(value: str | int | None) -> Decimal | None:
    return None if value is None else Decimal(value)


def as_arrow(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Convert the rows to an Arrow table with the schema of ``table``. Missing values become null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_df(spark: SparkSession, table: Table, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(as_arrow(table, rows), table.schema)


def write_file(path: Path, table: Table, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(as_arrow(table, rows), path)


def write_tables(folder: Path, tables: Mapping[Table, Iterable[Mapping]]) -> str:
    for table, rows in tables.items():
        write_file(folder / f"{table.name}.parquet", table, rows)
    return str(folder)


def store(warehouse: Warehouse, table: Table, *rows: Mapping) -> None:
    warehouse.publish(
        [
            warehouse.write(
                replace(table, make_df(warehouse.spark, table, *rows).coalesce(1))
            )
        ]
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in sorted order, as scalars for a single column and tuples otherwise."""
    selected_df = df.select(*columns).toDF(*map(str, range(len(columns))))
    return [
        row[0] if len(columns) == 1 else tuple(row)
        for row in selected_df.sort(*selected_df.columns).collect()
    ]


def member(meme_id: int, first_name="Ada", last_name="Quill", **more) -> dict:
    ids = dict(meme_ck=meme_id + 1000, meme_id=meme_id)
    return (
        ids
        | dict(first_name=first_name, last_name=last_name, birth_dt=BIRTH_DATE)
        | more
    )


def provider(prpr_id="P1", npi="N1", tax_id="T1", **more) -> dict:
    return (
        dict(
            prpr_id=prpr_id, prpr_npi=npi, mctn_id=tax_id, prpr_name=f"Clinic {prpr_id}"
        )
        | more
    )


def line(charge="100", first_day=date(2026, 1, 5), last_day=date(2026, 1, 9)) -> dict:
    return dict(
        cdml_chg_amt=amount(charge),
        cdml_from_dt=first_day,
        cdml_to_dt=last_day,
        diag_cd="D1",
        proc_cd="X1",
    )


def entry(role="85", npi="N1", tax_id="T1") -> dict:
    return dict(clpr_type=role, clpr_npi=npi, clpr_tax=tax_id, clpr_state="OR")


def submission(submission_id: int, **more) -> dict:
    """Build a submission that passes validation against the default ``member`` and ``provider``."""
    header = dict(
        submission_id=submission_id,
        received_at=days_ago(1),
        clcl_sub_type="M",
        clcl_ntwk_ind="I",
    )
    patient = dict(meme_first_name="Ada", meme_last_name="Quill", birth_dt=BIRTH_DATE)
    return header | patient | dict(lines=[line()], providers=[entry()]) | more


def claim(clcl_id: str, charge="100", **more) -> dict:
    header = dict(
        clcl_id=clcl_id,
        clcl_tot_chg=amount(charge),
        clcl_cur_sts="01",
        clcl_sub_type="M",
    )
    return header | dict(clcl_ntwk_ind="I", prpr_id="P1", meme_id=1) | more


def claim_lines(clcl_id: str, *charges) -> list[dict]:
    numbered_charges = enumerate(charges, start=1)
    return [
        dict(clcl_id=clcl_id, cdml_seq=seq, cdml_cur_sts="01", **line(charge))
        for seq, charge in numbered_charges
    ]


def request(
    request_id: int, clcl_id: str, *deductions: tuple, excd_id="C45", **more
) -> dict:
    deduction_rows = [
        dict(cdml_seq=seq, deduction_pcntg=amount(percent))
        for seq, percent in deductions
    ]
    header = dict(request_id=request_id, received_at=days_ago(1))
    return (
        header
        | dict(clcl_id=clcl_id, excd_id=excd_id, deductions=deduction_rows)
        | more
    )


def repayment(payment_id: int, paid_amount, clcl_id="C1", prpr_id="P1", **more) -> dict:
    header = dict(
        payment_id=payment_id, received_at=days_ago(1) + timedelta(seconds=payment_id)
    )
    return (
        header
        | dict(clcl_id=clcl_id, prpr_id=prpr_id, recov_amt=amount(paid_amount))
        | more
    )


def debt_key(ref_id: str) -> dict:
    return dict(acpr_ref_id=ref_id, acpr_type="MO", acpr_sub_type="M")


def receivable(ref_id: str, net_amount, age=0, **more) -> dict:
    balances = dict(
        acpr_orig_amt=amount(net_amount),
        acpr_net_amt=amount(net_amount),
        acpr_recov_amt=0,
        acpr_woff_amt=0,
    )
    attributes = dict(
        acpr_create_dt=days_ago(age), acpr_payee_id="P1", acpr_sts="A", clcl_id="C1"
    )
    return debt_key(ref_id) | balances | attributes | more


def case(ref_id: str, status: str, net_amount, age=0, **more) -> dict:
    history = [dict(status="OPEN", updt_dtm=days_ago(age))]
    state = dict(
        status=status,
        acpr_net_amt=amount(net_amount),
        acpr_create_dt=days_ago(age),
        history=history,
    )
    return debt_key(ref_id) | state | more


def posting(ref_id: str, event_type: str, reason: str, posted_amount=0, **more) -> dict:
    row = dict(
        acrh_event_type=event_type,
        acrh_mctr_rsn=reason,
        acrh_amt=amount(posted_amount),
        acrh_create_dt=days_ago(1),
    )
    return debt_key(ref_id) | row | more
