"""Tests for claim payment: pricing, settlement and receivable creation."""

from decimal import Decimal

import pytest

from claimloom.plans.payment import pay_claims
from claimloom.queries.trial import create_trial_warehouse
from claimloom.sources.tables import (
    CLAIM_LINES,
    CLAIMS,
    ERROR_LOG,
    LINE_KEY,
    PAYMENT_OUTCOMES,
    PAYMENT_REQUESTS,
    RECEIVABLE_CONFLICTS,
    RECEIVABLES,
)
from claimloom.sources.warehouse import Warehouse
from tests.builders import (
    NOW,
    claim,
    claim_lines,
    make_df,
    receivable,
    request,
    values,
    write_tables,
)
from tests.comparison import assert_same_tables
from tests.outages import Outage, with_write_failure

REDUCED, IN_FULL, DENIED, HALF_LISTED, FREE, TINY, CLASHING, ALREADY_PAID = (
    f"26S000000{n}" for n in range(1, 9)
)
CHARGES = {
    REDUCED: ["100", "200"],
    IN_FULL: ["230"],
    DENIED: ["664.33", "86", "855"],
    HALF_LISTED: ["100", "200"],
    FREE: ["0"],
    TINY: ["0.01"],
    CLASHING: ["50"],
}
INPUT_TABLES = {
    CLAIMS: [claim(id_, sum(map(Decimal, charges))) for id_, charges in CHARGES.items()]
    + [claim(ALREADY_PAID, clcl_cur_sts="02", clcl_tot_payable=100)],
    CLAIM_LINES: [
        row for id_, charges in CHARGES.items() for row in claim_lines(id_, *charges)
    ],
    RECEIVABLES: [receivable("ARI0000007", "9", clcl_id="25D0000007")],
}
REQUESTS = [
    request(1, REDUCED, (1, "5"), (2, "99"), (2, "25"), (7, "50")),
    request(2, IN_FULL.lower() + " ", (1, "0"), excd_id=""),
    request(3, DENIED, (1, "100"), (2, "100"), (3, "100"), excd_id="C18x"),
    request(4, HALF_LISTED, (1, "0")),
    request(5, FREE, (1, "10")),
    request(6, TINY, (1, "0.5")),
    request(7, CLASHING, (1, "100")),
    request(8, ALREADY_PAID, (1, "100")),
    request(9, REDUCED, (1, "100"), (2, "100")),
    request(10, "nobody's"),
]


@pytest.fixture(scope="module")
def unpaid(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("books"), INPUT_TABLES)
    return lambda: create_trial_warehouse(spark, data_dir, *INPUT_TABLES)


@pytest.fixture(scope="module")
def requests(spark):
    return make_df(spark, PAYMENT_REQUESTS, *reversed(REQUESTS), REQUESTS[0])


@pytest.fixture(scope="module")
def paid(unpaid, requests):
    warehouse = unpaid()
    pay_claims(warehouse, requests, NOW)
    return warehouse


def test_only_first_request_per_unpaid_claim_is_paid(paid):
    outcomes = values(paid.read(PAYMENT_OUTCOMES), "request_id", "outcome")
    assert [outcome for _, outcome in outcomes] == ["paid"] * 7 + [
        "refused",
        "refused",
        "unknown claim",
    ]


def test_payment_sets_header_payable_amount_and_status(paid):
    assert values(paid.read(CLAIMS), "clcl_id", "clcl_tot_payable", "clcl_cur_sts") == [
        (REDUCED, 245, "02"),
        (IN_FULL, 230, "02"),
        (DENIED, 0, "91"),
        (HALF_LISTED, 300, "02"),
        (FREE, 0, "91"),
        (TINY, Decimal("0.0099"), "02"),
        (CLASHING, 0, "91"),
        (ALREADY_PAID, 100, "02"),
    ]


def test_requested_lines_are_priced_and_all_lines_inherit_header_status(paid):
    lines_df = paid.read(CLAIM_LINES).filter(
        f"clcl_id IN {REDUCED, HALF_LISTED, CLASHING}"
    )
    assert values(
        lines_df,
        *LINE_KEY,
        "cdml_allow",
        "cdml_disallow",
        "cdml_disallow_excd",
        "cdml_cur_sts",
    ) == [
        (REDUCED, 1, 95, 5, "C45", "02"),
        (REDUCED, 2, 150, 50, "C45", "02"),
        (HALF_LISTED, 1, 100, 0, "C45", "02"),
        (HALF_LISTED, 2, None, None, None, "02"),
        (CLASHING, 1, 0, 50, "C45", "91"),
    ]


def test_reduction_creates_receivable_with_payable_amount_on_claim_link(paid):
    assert values(
        paid.read(RECEIVABLES),
        "acpr_ref_id",
        "acpr_type",
        "acpr_net_amt",
        "clov_amt",
        "excd_id",
    ) == [
        ("ARI0000001", "MR", 55, 245, "C45"),
        ("ARI0000003", "MO", Decimal("1605.33"), 0, "C18"),
        ("ARI0000004", "MR", 0, 300, "C45"),
        ("ARI0000006", "MR", Decimal("0.0001"), Decimal("0.0099"), "C45"),
        ("ARI0000007", "MO", 9, None, None),
    ]


def test_receivable_with_duplicate_key_is_recorded_as_conflict(paid):
    assert values(paid.read(RECEIVABLE_CONFLICTS), "clcl_id", "acpr_net_amt") == [
        (CLASHING, 50)
    ]


def test_rerun_does_not_duplicate_payments(spark, paid, requests):
    rerun_warehouse = create_trial_warehouse(
        spark, paid.root, *INPUT_TABLES, PAYMENT_OUTCOMES
    )
    requests_df = requests.union(
        make_df(spark, PAYMENT_REQUESTS, request(0, REDUCED, (1, "1")))
    )
    assert values(
        pay_claims(rerun_warehouse, requests_df, NOW).outcomes, "request_id", "outcome"
    ) == [(0, "refused")]
    assert_same_tables(rerun_warehouse, paid, INPUT_TABLES)


def test_write_failure_commits_no_payments(spark, unpaid, requests):
    before = unpaid()
    with pytest.raises(Outage):
        pay_claims(with_write_failure(before, RECEIVABLES), requests, NOW)
    after = Warehouse(spark, before.root)
    assert_same_tables(after, before, [*INPUT_TABLES, PAYMENT_OUTCOMES])
    assert values(after.read(ERROR_LOG), "job_name") == ["pay_claims"]
