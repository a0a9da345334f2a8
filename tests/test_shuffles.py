"""Tests for shuffle volume when a job's batch is too large to broadcast."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from claimloom.operators.joins import FEW_KEYS
from claimloom.operators.validation import validate, validate_stored
from claimloom.plans.adjudication import check_staging
from claimloom.plans.payment import pay_claims
from claimloom.sources.tables import (
    CLAIM_LINES,
    CLAIMS,
    MEMBERS,
    PAYMENT_REQUESTS,
    PROVIDERS,
    STAGED_CLAIMS,
)
from claimloom.sources.warehouse import Warehouse, replace
from tests.builders import (
    NOW,
    claim,
    claim_lines,
    make_df,
    member,
    provider,
    request,
    store,
    submission,
)
from tests.executions import recorded

pytestmark = pytest.mark.usefixtures("many_tasks")
# Incompressible text, so that rows containing it dominate the shuffle size.
LARGE_PAYLOAD_EXPR = (
    "concat(sha2(string(id), 512), sha2(string(-id), 512), sha2(concat(id, 'x'), 512))"
)


@pytest.fixture
def books(spark, tmp_path):
    return Warehouse(spark, str(tmp_path), numbers_per_range=None)


def store_copies(
    warehouse: Warehouse, table, template_row: dict, num_rows: int, **column_exprs: str
) -> None:
    df = warehouse.spark.range(num_rows).crossJoin(
        broadcast(make_df(warehouse.spark, table, template_row))
    )
    df = df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    ).drop("id")
    warehouse.publish([warehouse.write(replace(table, df))])


def measure_shuffle_bytes(df) -> int:
    with recorded(df.sparkSession) as metrics:
        df.repartition("clcl_id").write.save(format="noop", mode="append")
    return metrics.shuffled_bytes


def test_payment_does_not_shuffle_unrelated_claim_lines(books):
    num_paid = FEW_KEYS + 1
    store_copies(books, CLAIMS, claim("C"), num_paid, clcl_id="concat('C', id)")
    store_copies(
        books,
        CLAIM_LINES,
        *claim_lines("C", 100),
        10 * num_paid,
        clcl_id="concat('C', id)",
        diag_cd=LARGE_PAYLOAD_EXPR
    )
    store_copies(
        books,
        PAYMENT_REQUESTS,
        request(0, "C", (1, 0)),
        num_paid,
        clcl_id="concat('C', id)",
        request_id="id",
    )
    full_shuffle_bytes = measure_shuffle_bytes(books.read(CLAIM_LINES))
    with recorded(books.spark) as metrics:
        pay_claims(books, books.read(PAYMENT_REQUESTS), NOW)
    assert dict(books.read(CLAIM_LINES).groupBy("cdml_cur_sts").count().collect()) == {
        "01": 9 * num_paid,
        "02": num_paid,
    }
    assert metrics.shuffled_bytes < full_shuffle_bytes / 2


def test_validation_shuffles_staged_claims_once(books):
    store(books, MEMBERS, member(1))
    store(books, PROVIDERS, provider())
    staged_claim = submission(0, clcl_cur_sts="16")
    store_copies(
        books,
        STAGED_CLAIMS,
        staged_claim,
        5000,
        clcl_id="concat('C', id)",
        clcl_pa_acct_no=LARGE_PAYLOAD_EXPR,
    )
    full_shuffle_bytes = measure_shuffle_bytes(books.read(STAGED_CLAIMS))
    with recorded(books.spark) as metrics:
        assert check_staging(books, NOW).isEmpty()
    assert metrics.shuffled_bytes < 1.5 * full_shuffle_bytes


def test_stored_claims_with_duplicate_or_null_ids_match_correct_member(spark):
    patients = [
        ("C1", "Ada"),
        ("C1", "Ada"),
        ("C1", "Bo"),
        ("C1", "Cy"),
        (None, "Bo"),
        (None, None),
        ("C2", "Bo"),
    ]
    rows = (
        submission(0, clcl_id=clcl_id, meme_first_name=name, clcl_cur_sts="16")
        for clcl_id, name in patients
    )
    reference_dfs = make_df(spark, MEMBERS, member(1), member(2, "Bo")), make_df(
        spark, PROVIDERS, provider()
    )
    staged_df = make_df(spark, STAGED_CLAIMS, *rows)
    actual_df = validate_stored(staged_df, *reference_dfs)
    expected_df = validate(staged_df, *reference_dfs).select(*actual_df.columns)
    assert sorted(map(str, actual_df.collect())) == sorted(
        map(str, expected_df.collect())
    )
