"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import expr, lit

from claimloom.plans.exports import store_member_sketches
from claimloom.queries.claims import (
    approx_charge_percentiles,
    approx_frequent_code_pairs,
    approx_provider_member_reach,
)
from claimloom.reports.sketches import frequent_code_pairs, provider_member_reach
from claimloom.sources.tables import CLAIMS, MEMBER_SKETCHES
from tests.builders import NOW, claim, make_df, values
from tests.comparison import run_sql


@pytest.fixture(params=["large_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(sql: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def test_member_counts_are_within_five_percent(spark, data_dir):
    expected = exact(
        """SELECT prpr_id, coalesce(month, 'all'), count(*), count(DISTINCT meme_id)
        FROM (SELECT prpr_id, meme_id, strftime(clcl_input_dt, '%Y-%m') AS month FROM claims)
        WHERE COLUMNS(*) IS NOT NULL GROUP BY prpr_id, ROLLUP (month) ORDER BY ALL""",
        data_dir,
    )
    actual = values(
        approx_provider_member_reach(spark, data_dir),
        "prpr_id",
        "month",
        "claim_count",
        "approx_members",
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert all(
        abs(row[3] - exact_row[3]) <= max(2, 0.05 * exact_row[3])
        for row, exact_row in zip(actual, expected)
    )


def test_reprocessing_a_month_does_not_double_count(spark, warehouse):
    for month, member_ids in ((1, [1, 2]), (2, [2]), (2, [2, 3])):
        claims = (
            claim(f"C{id_}", meme_id=id_, clcl_input_dt=datetime(2026, month, 1))
            for id_ in member_ids
        )
        store_member_sketches(warehouse, make_df(spark, CLAIMS, *claims), NOW)
    reach = values(
        provider_member_reach(warehouse.read(MEMBER_SKETCHES)),
        "month",
        "claim_count",
        "approx_members",
    )
    assert reach == [("2026-01", 2, 2), ("2026-02", 2, 2), ("all", 4, 3)]


def test_percentiles_are_observed_charges_within_rank_tolerance(spark, data_dir):
    from_clause = "FROM claim_lines WHERE cdml_chg_amt > 0 AND proc_cd <> ''"
    charges_by_code = dict(
        exact(
            f"SELECT proc_cd, list_sort(list(cdml_chg_amt)) {from_clause} GROUP BY proc_cd",
            data_dir,
        )
    )
    actual = approx_charge_percentiles(spark, data_dir).collect()
    assert sorted(row.proc_cd for row in actual) == sorted(charges_by_code)
    for row in actual:
        charges = charges_by_code[row.proc_cd]
        tolerance = 0.005 * row.line_count + 1
        assert (row.line_count, row.min_charge, row.max_charge) == (
            len(charges),
            charges[0],
            charges[-1],
        )
        for quantile, charge in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(charges, charge) + 1
            max_rank = bisect_right(charges, charge)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(charges)
                <= max_rank + tolerance
            )


def assert_frequent_pairs(actual: list, exact_counts: dict[tuple, int]) -> None:
    total_lines = sum(exact_counts.values())
    rows_by_pair = {(row.diag_cd, row.proc_cd): row for row in actual}
    assert len(rows_by_pair) == len(actual)
    assert {
        pair for pair, count in exact_counts.items() if count >= 0.001 * total_lines
    } <= set(rows_by_pair)
    for pair, row in rows_by_pair.items():
        assert (
            row.total_lines == total_lines
            and exact_counts[pair] >= 0.0005 * total_lines
        )
        assert abs(row.approx_lines - exact_counts[pair]) <= 0.0002 * total_lines


def test_every_frequent_pair_is_listed(spark, data_dir):
    sql = "SELECT diag_cd, proc_cd, count(*) FROM claim_lines WHERE diag_cd <> '' AND proc_cd <> '' GROUP BY ALL"
    exact_counts = {row[:2]: row[2] for row in exact(sql, data_dir)}
    assert_frequent_pairs(
        approx_frequent_code_pairs(spark, data_dir).collect(), exact_counts
    )


def test_frequent_pairs_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    code_col = expr("string(if(id % 10 = 0, floor(sqrt(id % 100000) / 3), id + 1000))")
    lines_df = spark.range(300_000, numPartitions=3).select(
        lit("D").alias("diag_cd"), code_col.alias("proc_cd")
    )
    exact_counts = Counter(
        ("D", proc_cd) for proc_cd in lines_df.toArrow()["proc_cd"].to_pylist()
    )
    assert_frequent_pairs(frequent_code_pairs(lines_df).collect(), exact_counts)
