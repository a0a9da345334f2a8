"""Tests that batch I/O scales with the affected data: partition pruning, rows rewritten and row group skipping."""

import re
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimloom.plans.adjudication import adjudicate
from claimloom.plans.collection import collect_debts, read_run_letters
from claimloom.plans.maintenance import take_over
from claimloom.plans.payment import pay_claims
from claimloom.plans.recovery import post_recoveries
from claimloom.queries.operations import claim_lifecycle
from claimloom.queries.operations_sql import CLAIM_LIFECYCLE
from claimloom.sources import tables
from claimloom.sources.folders import Folder, encode_folders, decode_folders
from claimloom.sources.ranges import MAX_IN_LIST_IDS, Reach
from claimloom.sources.tables import (
    CASES,
    CLAIM_LINES,
    CLAIMS,
    LEDGER,
    LINKS,
    RECEIVABLES,
    STATE,
)
from claimloom.sources.warehouse import Warehouse, append
from claimloom.streaming.totals import LEDGER_TOTALS, stream_ledger_totals
from tests import builders
from tests.builders import (
    NOW,
    case,
    claim,
    claim_lines,
    make_df,
    posting,
    receivable,
    repayment,
    request,
    store,
    values,
)
from tests.comparison import assert_same_rows, run_sql


def claim_id(number: int) -> str:
    return f"26S{number:07}"


def receivable_ref(number: int) -> str:
    return f"ARI{number:07}"


class WarehouseSpy(Warehouse):
    """Warehouse that records the partitions read and the query plan of each table's latest write."""

    def __init__(self, *args):
        super().__init__(*args)
        self.opened, self.plans = defaultdict(set), {}

    def _load(self, table, schema, paths, **options):
        if "basePath" in options:
            self.opened[table] |= {
                re.sub(r".*/batch=\d+/?", "", path) for path in paths
            }
        return super()._load(table, schema, paths, **options)

    def write(self, change):
        self.plans[change.table] = change.rows._jdf.queryExecution()
        return super().write(change)

    def ranges_opened(self) -> set[int]:
        return {
            int(id_range)
            for paths in self.opened.values()
            for id_range in re.findall(r"id_range=(\d+)", str(paths))
        }

    def first_use(self, table, column: str) -> str:
        """Return the nearest join or exchange above the scan of ``column`` in the table's physical write plan."""
        plan_lines = self.plans[table].executedPlan().toString().splitlines()
        scan_index = next(
            i
            for i, line in enumerate(plan_lines)
            if "FileScan" in line and column in line
        )
        return next(
            line
            for line in plan_lines[scan_index::-1]
            if re.search("Join|Exchange", line)
        )

    def rows_written(self, table) -> Counter:
        row_counts = Counter()
        for file in Path(urlparse(self.root).path, table.name).rglob("*.parquet"):
            row_counts["/".join(file.parts[-3:-1])] += pq.read_metadata(file).num_rows
        return row_counts


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Seed 20 ID ranges of 100 claims. Every other claim is paid and has a receivable; half the receivables are active."""
    numbers = range(2000)
    base_dir = tmp_path_factory.mktemp("history")
    receivables = [
        receivable(
            receivable_ref(n), "10", 50, clcl_id=claim_id(n), acpr_sts="AI"[n % 4 // 2]
        )
        for n in numbers[::2]
    ]
    rows_by_table = {
        tables.MEMBERS: [builders.member(1)],
        tables.PROVIDERS: [builders.provider()],
        tables.STAGED_CLAIMS: [claim(claim_id(150), clcl_cur_sts="15")],
        CLAIMS: [claim(claim_id(n), clcl_cur_sts=["02", "01"][n % 2]) for n in numbers],
        CLAIM_LINES: [
            line for n in numbers for line in claim_lines(claim_id(n), "60", "40")
        ],
        RECEIVABLES: [
            *receivables,
            receivable(receivable_ref(1901), "80", 3, clcl_id=claim_id(302)),
        ],
        LEDGER: [
            posting(receivable_ref(2), "R", "RECOVERY", 5),
            posting(receivable_ref(4), "W", " HOLD"),
        ],
        CASES: [
            case(receivable_ref(2), "CLOSE", "0", 50),
            case(receivable_ref(800), "CLOSE", "10", 50),
        ],
    }
    warehouse = Warehouse(spark, str(base_dir / "books"))
    take_over(
        warehouse,
        builders.write_tables(base_dir / "export", rows_by_table),
        numbers_per_range=100,
    )
    return warehouse.root


@pytest.fixture
def books(spark, history, tmp_path):
    warehouse = WarehouseSpy(spark, str(tmp_path / "books"))
    warehouse.adopt(history, [*STATE, LINKS])
    return warehouse


def test_paying_one_claim_reads_and_rewrites_one_range(spark, books):
    pay_claims(
        books,
        make_df(
            spark,
            tables.PAYMENT_REQUESTS,
            request(1, claim_id(1205), (1, "50"), (2, "0")),
        ),
        NOW,
    )
    assert books.ranges_opened() == {12}
    assert books.rows_written(CLAIMS) == {
        "state=open/id_range=12": 49,
        "state=closed/id_range=12": 1,
    }
    assert books.rows_written(CLAIM_LINES) == {
        "state=open/id_range=12": 98,
        "state=closed/id_range=12": 2,
    }
    assert books.rows_written(LINKS) == {"kind=own/id_range=12": 1}
    lines_df = books.read(CLAIM_LINES)
    assert (
        lines_df.count() == 4000
        and sum("state=open/id_range=12/" in file for file in lines_df.inputFiles())
        == 1
    )


def test_adjudicating_new_claims_reads_no_existing_ranges(spark, books):
    outcomes_df = adjudicate(
        books,
        make_df(
            spark, tables.SUBMISSIONS, builders.submission(1), builders.submission(2)
        ),
        NOW,
    )
    assert values(outcomes_df, "clcl_id", "clcl_cur_sts") == [
        ("26O0002000", "01"),
        ("26O0002001", "01"),
    ]
    assert books.ranges_opened() == set() and books.rows_written(CLAIMS) == {
        "state=open/id_range=20": 2
    }


def test_repayment_finds_receivable_in_another_range_via_links(spark, books):
    receipts_df = post_recoveries(
        books,
        make_df(spark, tables.RECOVERY_PAYMENTS, repayment(1, 30, claim_id(302))),
        NOW,
    )
    assert values(receipts_df, "acpr_ref_id", "remaining_net_amt") == [
        (receivable_ref(1901), 50)
    ]
    assert books.opened == {
        LINKS: {"kind=own/id_range=3"},
        RECEIVABLES: {f"state=open/id_range={n}" for n in (3, 19)},
    }
    assert books.rows_written(RECEIVABLES) == {"state=open/id_range=19": 26}


def test_collection_prunes_historical_partitions_and_archives_repaid_cases(
    spark, books
):
    post_recoveries(
        books,
        make_df(spark, tables.RECOVERY_PAYMENTS, repayment(1, 10, claim_id(800))),
        NOW,
    )
    books.opened.clear()
    collect_debts(books, NOW)
    closed_partitions = {
        table: {path for path in paths if "closed" in path}
        for table, paths in books.opened.items()
    }
    assert (closed_partitions[RECEIVABLES], closed_partitions[CASES]) == (
        {"state=closed/id_range=8"},
        set(),
    )
    assert closed_partitions[CLAIMS] == {"state=closed/id_range=3"} and books.opened[
        LEDGER
    ] == {"kind=holds/month=2026-09"}
    assert (
        values(books.read_open(CASES), "acpr_ref_id") == [receivable_ref(1901)]
        and books.read(CASES).count() == 3
    )


def test_small_worklist_is_broadcast_when_claims_exceed_broadcast_threshold(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    warehouse = WarehouseSpy(spark, str(tmp_path / "books"))
    store(warehouse, CLAIMS, *(claim(claim_id(number)) for number in range(40_000)))
    store(
        warehouse,
        RECEIVABLES,
        receivable(receivable_ref(7), "80", 3, clcl_id=claim_id(7)),
    )
    assert values(collect_debts(warehouse, NOW), "provider_type") == ["PAR"]
    assert re.search(
        "BroadcastHashJoin.*LeftSemi", warehouse.first_use(CASES, "clcl_ntwk_ind")
    )


def test_small_posting_batch_does_not_shuffle_receivables(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    warehouse = WarehouseSpy(spark, str(tmp_path / "books"))
    store(
        warehouse,
        RECEIVABLES,
        *(receivable(receivable_ref(number), "80") for number in range(40_000)),
    )
    builders.write_file(
        tmp_path / "inbox" / "1.parquet",
        LEDGER,
        [posting(receivable_ref(7), "R", "RECOVERY", 5)],
    )
    stream_ledger_totals(warehouse, str(tmp_path / "inbox")).awaitTermination()
    assert values(warehouse.read(LEDGER_TOTALS), "prpr_id", "recovered") == [("P1", 5)]
    assert re.search(
        "BroadcastHashJoin.*LeftSemi",
        warehouse.first_use(LEDGER_TOTALS, "acpr_payee_id"),
    )


def test_read_run_letters_scans_only_run_month_partition(spark, tmp_path):
    warehouse = WarehouseSpy(spark, str(tmp_path / "books"))
    run_times = [
        NOW,
        NOW.replace(hour=7),
        builders.days_ago(1),
        builders.days_ago(400),
        None,
    ]
    store(
        warehouse, tables.LETTERS, *(dict(run_time=run_time) for run_time in run_times)
    )
    assert values(read_run_letters(warehouse, NOW), "run_time") == [NOW]
    assert warehouse.opened == {tables.LETTERS: {"month=2026-10"}}


def test_id_lookup_skips_non_matching_row_groups(spark, warehouse):
    warehouse.rows_per_row_group = 500
    store(
        warehouse,
        CLAIMS,
        *(
            claim(claim_id(n * 7919 % 20_000 * 2), clcl_cur_sts="02")
            for n in range(20_000)
        ),
    )

    def look_up_claims(numbers) -> tuple[list[str], int]:
        claims_df = warehouse.read(
            CLAIMS,
            Reach(
                make_df(spark, CLAIMS, *(claim(claim_id(n)) for n in numbers)),
                "clcl_id",
            ),
        )
        matched_ids = sorted(row.clcl_id for row in claims_df.collect())
        scan = claims_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return matched_ids, scan.metrics().apply("numOutputRows").value() // 500

    assert look_up_claims([10, 20_000, 39_998]) == (
        [claim_id(n) for n in (10, 20_000, 39_998)],
        3,
    )
    # The absent odd IDs fall within the min/max statistics of every row group, so only Bloom filters can exclude them.
    matched_ids, row_groups_read = look_up_claims([10, *range(501, 40_000, 1000)])
    assert matched_ids == [claim_id(10)] and row_groups_read <= 4
    large_id_range = range(5000, 5000 + 4 * MAX_IN_LIST_IDS, 2)
    assert look_up_claims(large_id_range) == ([claim_id(n) for n in large_id_range], 1)


def test_update_supports_arbitrary_id_formats(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "odd books"), numbers_per_range=10)
    ids = [
        "C1",
        "",
        "26S-5",
        "26S 12",
        claim_id(12),
        "26A12",
        f"26S{2**63 - 1}",
        f"26S{2**63}",
        claim_id(700),
    ]
    warehouse.publish(
        [warehouse.write(append(CLAIMS, make_df(spark, CLAIMS, *map(claim, ids))))]
    )
    for updated_ids in (ids[::2], ids[1::2], []):
        warehouse.publish(
            [
                warehouse.write(
                    warehouse.update(
                        CLAIMS,
                        make_df(
                            spark, CLAIMS, *(claim(id_, "5") for id_ in updated_ids)
                        ),
                    )
                )
            ]
        )
    assert values(warehouse.read(CLAIMS), "clcl_id", "clcl_tot_chg") == [
        (id_, 5) for id_ in sorted(ids)
    ]
    with pytest.raises(ValueError, match="already divided"):
        warehouse.resize_ranges(20)


def test_claim_lifecycle_with_small_ranges_matches_reference_sql(
    spark, warehouse, messy_dir
):
    take_over(warehouse, messy_dir, start_after=0, numbers_per_range=50)
    assert (
        len({file.split("/")[-2] for file in warehouse.read(CLAIMS).inputFiles()}) > 2
    )
    actual_df = claim_lifecycle(spark, messy_dir, output_dir=warehouse.root)
    assert_same_rows(actual_df.toArrow(), run_sql(CLAIM_LIFECYCLE, messy_dir))


@given(
    st.sets(
        st.builds(
            Folder,
            st.just("t"),
            st.sampled_from(["", "s=a"]),
            st.integers(0, 6),
            st.integers(-1, 6),
        )
    )
)
def test_folder_encoding_round_trips(folders):
    assert sorted(decode_folders(encode_folders(folders))) == sorted(folders)


def test_compacted_table_encodes_to_one_entry_regardless_of_range_count():
    assert (
        len(
            encode_folders(
                Folder("claims", "state=closed", 1, id_range)
                for id_range in range(10_000)
            )
        )
        == 1
    )
