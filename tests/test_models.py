"""Tests for model holdout accuracy, target leakage and reproducibility."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from claimloom.functions.dates import moment
from claimloom.models.allowed_amount import allowed_amounts
from claimloom.models.denial import denial_risk
from claimloom.models.linkage import link_patients
from claimloom.models.repayment import (
    build_receivable_examples,
    predict_repayment_likelihood,
)
from claimloom.models.segments import FEATURES, billing_segments
from claimloom.models.store import ModelFolder
from claimloom.queries import models
from claimloom.queries.adjudication_sql import CLAIM_ADJUDICATION
from claimloom.sources.files import read_table, read_tables
from claimloom.sources.tables import (
    CLAIM_LINES,
    CLAIMS,
    MEMBERS,
    PROVIDERS,
    RECEIVABLES,
    SUBMISSIONS,
)
from tests.builders import (
    NOW,
    claim,
    claim_lines,
    days_ago,
    make_df,
    member,
    receivable,
    submission,
    values,
)
from tests.comparison import assert_same_frames, assert_same_rows, run_sql


@pytest.fixture
def folder(spark, tmp_path):
    return ModelFolder(spark, str(tmp_path / "first"))


@pytest.fixture
def second_folder(spark, tmp_path):
    return ModelFolder(spark, str(tmp_path / "second"))


def join_baseline(predictions_df, sql: str, data_dir: str) -> pd.DataFrame:
    """Outer-join the predictions to the naive baseline that ``sql`` computes for every row that should be scored."""
    return predictions_df.toPandas().merge(
        run_sql(sql, data_dir).to_pandas(), how="outer", validate="one_to_one"
    )


def area_under_curve(scored_pdf: pd.DataFrame, score_col: str) -> float:
    labelled_pdf = scored_pdf.dropna(subset="label")
    is_positive = labelled_pdf["label"] == 1
    u_statistic = (
        labelled_pdf[score_col].rank()[is_positive].sum()
        - is_positive.sum() * (is_positive.sum() + 1) / 2
    )
    return u_statistic / (is_positive.sum() * (~is_positive).sum())


def assert_beats_baseline(
    scored_pdf: pd.DataFrame, score_col: str, margin: float, metrics: dict
) -> None:
    auc = area_under_curve(scored_pdf, score_col)
    baseline_auc = area_under_curve(scored_pdf, "yardstick")
    assert (
        scored_pdf[score_col].between(0, 1).all()
        and scored_pdf["yardstick"].notna().all()
    )
    assert auc >= baseline_auc + margin
    assert (metrics["auc"], metrics["baseline_auc"]) == pytest.approx(
        (auc, baseline_auc), abs=0.01
    )


def test_denial_risk(spark, large_dir, folder, second_folder):
    scored_df = models.denial_risk_model(spark, large_dir, model_dir=folder.path)
    baseline_sql = """
        WITH known AS (
            SELECT *, if(clcl_input_dt < '2026-08-01', (nullif(clcl_cur_sts, '01') = '91')::INT, NULL) AS denied
            FROM claims WHERE clcl_cur_sts IN ('01', '02', '91')
        )
        SELECT clcl_id, coalesce(avg(denied) OVER (PARTITION BY clcl_ntwk_ind), avg(denied) OVER ()) AS yardstick
        FROM known QUALIFY denied IS NULL"""
    comparison_pdf = join_baseline(scored_df, baseline_sql, large_dir)
    assert_beats_baseline(
        comparison_pdf, "denial_probability", 0.03, folder.load("quality")
    )

    claims_df, lines_df = read_tables(spark, large_dir, CLAIMS, CLAIM_LINES)
    is_holdout = col("clcl_input_dt") >= moment(models.HOLD_OUT_FROM)
    masked_status = when(
        is_holdout & col("clcl_cur_sts").isin("02", "91"), "01"
    ).otherwise(col("clcl_cur_sts"))
    masked_df = (
        claims_df.withColumn("clcl_cur_sts", masked_status)
        .drop("clcl_tot_payable")
        .repartition(5)
    )
    unpriced_df = lines_df.drop(
        "cdml_allow", "cdml_disallow", "cdml_disallow_excd", "cdml_cur_sts"
    )
    rerun_df = denial_risk(masked_df, unpriced_df, models.HOLD_OUT_FROM, second_folder)
    assert_same_frames(rerun_df.drop("label"), scored_df.drop("label"))


def test_repayment_likelihood(spark, large_dir, folder, second_folder):
    scored_df = models.recovery_likelihood_model(
        spark, large_dir, model_dir=folder.path
    )
    baseline_sql = """
        WITH known AS (
            SELECT *, if(acpr_create_dt < '2026-06-01', (acpr_recov_amt >= acpr_orig_amt IS TRUE)::INT, NULL) AS repaid
            FROM receivables WHERE acpr_orig_amt > 0 AND acpr_create_dt IS NOT NULL AND acpr_sts IS DISTINCT FROM 'V'
        )
        SELECT acpr_ref_id, acpr_type, acpr_sub_type, avg(repaid) OVER (PARTITION BY acpr_type) AS yardstick
        FROM known QUALIFY repaid IS NULL"""
    comparison_pdf = join_baseline(scored_df, baseline_sql, large_dir)
    assert_beats_baseline(
        comparison_pdf, "repay_probability", 0.05, folder.load("quality")
    )

    receivables_df, claims_df, providers_df = read_tables(
        spark, large_dir, RECEIVABLES, CLAIMS, PROVIDERS
    )
    masked_amt = when(
        col("acpr_create_dt") < moment(models.DEBT_HOLD_OUT_FROM), col("acpr_recov_amt")
    )
    masked_df = (
        receivables_df.withColumn("acpr_recov_amt", masked_amt)
        .drop("acpr_net_amt", "acpr_woff_amt")
        .repartition(5)
    )
    examples_df = build_receivable_examples(
        masked_df, claims_df, providers_df, models.HOLD_OUT_FROM
    )
    rerun_df = predict_repayment_likelihood(
        examples_df, models.DEBT_HOLD_OUT_FROM, second_folder
    )
    assert_same_frames(rerun_df.drop("label"), scored_df.drop("label"))


def test_allowed_amounts(spark, large_dir, folder, second_folder):
    predictions_df = models.allowed_amount_model(
        spark, large_dir, model_dir=folder.path
    )
    baseline_sql = """
        WITH known AS (
            SELECT *, cdml_cur_sts = '02' AND cdml_allow IS NOT NULL AND cdml_input_dt < '2026-08-01' AS learned
            FROM claim_lines WHERE cdml_chg_amt > 0 AND cdml_cur_sts IN ('01', '02')
        )
        SELECT clcl_id, cdml_seq, cdml_chg_amt::DOUBLE AS charge,
            charge * (SELECT sum(cdml_allow) / sum(cdml_chg_amt) FROM known WHERE learned) AS yardstick
        FROM known WHERE learned IS NOT TRUE"""
    comparison_pdf = join_baseline(predictions_df, baseline_sql, large_dir)
    actual = comparison_pdf["actual_allow"].astype(float)
    mae, baseline_mae = (
        (comparison_pdf[name] - actual).abs().mean()
        for name in ("predicted_allow", "yardstick")
    )
    assert comparison_pdf["predicted_allow"].between(0, comparison_pdf["charge"]).all()
    assert mae <= 0.9 * baseline_mae
    assert folder.load("quality")["mean_absolute_error"] == pytest.approx(mae)

    lines_df = read_table(spark, large_dir, CLAIM_LINES)
    masked_amt = when(
        col("cdml_input_dt") < moment(models.HOLD_OUT_FROM), col("cdml_allow")
    )
    masked_df = (
        lines_df.withColumn("cdml_allow", masked_amt)
        .drop("cdml_disallow", "cdml_disallow_excd")
        .repartition(5)
    )
    rerun_df = allowed_amounts(masked_df, models.HOLD_OUT_FROM, second_folder)
    assert_same_frames(
        rerun_df.drop("actual_allow"), predictions_df.drop("actual_allow")
    )


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_billing_segments_are_compact_and_reproducible(
    spark, request, tables, second_folder
):
    data_dir = request.getfixturevalue(tables)
    segments_df = models.provider_billing_segments(spark, data_dir)
    providers_pdf = segments_df.toPandas()
    features = providers_pdf[list(FEATURES)].to_numpy()
    labels = providers_pdf["segment"].to_numpy()
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    distances = np.array(
        [
            ((scaled - scaled[labels == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == labels).mean() >= 0.9
    assert distances[labels, np.arange(len(scaled))].sum() <= 0.55 * (scaled**2).sum()

    assert_same_frames(
        billing_segments(
            read_table(spark, data_dir, CLAIMS).repartition(5), second_folder
        ),
        segments_df,
    )


def test_denial_risk_learns_provider_rates_and_handles_unseen_values(spark, folder):
    def make_claim(number: int, denied: bool, prpr_id: str) -> dict:
        return claim(
            f"C{number}",
            prpr_id=prpr_id,
            clcl_cur_sts="91" if denied else "02",
            clcl_input_dt=days_ago(9),
        )

    history = [make_claim(n, n % 10 > 0, "BAD") for n in range(100)] + [
        make_claim(n, n % 10 == 0, "P1") for n in range(100, 200)
    ]
    blank_claim = dict(clcl_id="blank", clcl_cur_sts="01")
    new_claims = [
        claim("bad", prpr_id="BAD"),
        claim("good"),
        claim("negative", "-5", prpr_id="NEW"),
        blank_claim,
    ]
    scored_df = denial_risk(
        make_df(spark, CLAIMS, *history, *new_claims),
        make_df(spark, CLAIM_LINES),
        NOW,
        folder,
    )
    risk = dict(values(scored_df, "clcl_id", "denial_probability"))
    assert (
        len(risk) == 4
        and risk["good"] < 0.2 < risk["negative"] < 0.8 < risk["bad"]
        and 0 < risk["blank"] < 1
    )


def test_repayment_likelihood_falls_back_to_base_rate_without_positive_labels(
    spark, folder
):
    receivables = [
        receivable(f"R{i}", "50", age=9, acpr_recov_amt=None) for i in range(9)
    ]
    receivables += [
        receivable("new", "50", acpr_payee_id=None, acpr_sts=None),
        receivable("void", "50", acpr_sts="V"),
    ]
    claims_df = make_df(spark, CLAIMS)
    providers_df = make_df(spark, PROVIDERS)
    examples_df = build_receivable_examples(
        make_df(spark, RECEIVABLES, *receivables), claims_df, providers_df, NOW
    )
    scores = values(
        predict_repayment_likelihood(examples_df, NOW, folder),
        "acpr_ref_id",
        "label",
        "repay_probability",
    )
    assert scores == [("new", None, pytest.approx(0.05, abs=0.001))]


def test_allowed_amount_uses_median_procedure_rate_with_network_fallback(spark, folder):
    def make_line(
        clcl_id: str,
        proc_cd: str | None,
        allowed: int | None = None,
        network: str | None = "I",
    ) -> dict:
        (base_line,) = claim_lines(clcl_id, "200")
        pricing = dict(
            cdml_allow=allowed,
            cdml_cur_sts="01" if allowed is None else "02",
            cdml_input_dt=days_ago(9),
        )
        return base_line | pricing | dict(proc_cd=proc_cd, cdml_ntwk_ind=network)

    paid = [
        ("A", 100),
        ("A", 100),
        ("A", -30),
        ("B", 180),
        ("B", 180),
        ("B", 900),
        ("B", 180),
        ("A", 20, "O"),
    ]
    unpaid = [
        make_line("known", "A"),
        make_line("no codes", None, network=None),
        make_line("rare", "A", network="O"),
    ]
    lines_df = make_df(
        spark,
        CLAIM_LINES,
        *(make_line(f"C{i}", *line) for i, line in enumerate(paid)),
        *unpaid,
    )
    predictions = values(
        allowed_amounts(lines_df, NOW, folder), "clcl_id", "predicted_allow"
    )
    assert predictions == [("known", 100), ("no codes", 180), ("rare", 20)]

    saved_model_predictions_df = allowed_amounts(
        make_df(spark, CLAIM_LINES, *unpaid), NOW, folder
    )
    assert (
        values(saved_model_predictions_df, "clcl_id", "predicted_allow") == predictions
    )


def test_providers_with_similar_billing_share_a_segment(spark, folder):
    profiles = [
        dict(charge=10),
        dict(charge=10**6),
        dict(clcl_ntwk_ind="O"),
        dict(clcl_cur_sts="91"),
    ]
    claims = [
        claim(f"C{n}", **dict(prpr_id=f"P{n:02}", clcl_cur_sts="02") | profiles[n % 4])
        for n in range(40)
    ]
    excluded = [
        claim("free", "0", clcl_cur_sts="02"),
        claim("nobody's", prpr_id=None, clcl_cur_sts="02"),
    ]
    actual = values(
        billing_segments(make_df(spark, CLAIMS, *claims, *excluded), folder),
        "prpr_id",
        "segment",
    )
    segments = [segment for _, segment in actual]
    assert len(set(segments)) == 4 and segments == segments[:4] * 10


def test_linkage_matches_corrupted_records_and_scores_non_members_low(spark, folder):
    # Synthetic member records with intentionally corrupted fields.
    rng = Random(21)

    def make_member(meme_id: int) -> dict:
        first_name, last_name = (
            "".join(rng.choices("abdeiklmnorstu", k=length)).title()
            for length in (5, 7)
        )
        birth_date = date(1950, 1, 1) + timedelta(days=rng.randrange(3000))
        return member(
            meme_id,
            first_name,
            last_name,
            birth_dt=birth_date,
            mid_init=rng.choice("ABCDEFGH"),
        )

    corruptions = [
        lambda row: dict(first_name=row["first_name"][:-1]),
        lambda row: dict(last_name=row["last_name"][:2] + "xx" + row["last_name"][4:]),
        lambda row: dict(last_name=row["last_name"] + "-Ng Jr"),
        lambda row: dict(birth_dt=row["birth_dt"] + timedelta(days=1)),
        lambda row: dict(birth_dt=None),
    ]
    members = [make_member(i) for i in range(1500)]
    corrupted = [row | corruptions[row["meme_id"] % 5](row) for row in members[:200]]
    non_members = [make_member(i) for i in range(2000, 2100)]
    submissions = [
        submission(
            p["meme_id"], meme_first_name=p["first_name"], meme_last_name=p["last_name"]
        )
        | p
        for p in [*corrupted, *members[200:], *non_members]
    ]
    links = link_patients(
        make_df(spark, SUBMISSIONS, *submissions),
        make_df(spark, MEMBERS, *members),
        folder,
    ).collect()

    assert sorted(link.submission_id for link in links) == [
        *range(200),
        *range(2000, 2100),
    ]
    confident_links = [link for link in links if link.confidence > 0.5]
    assert len(confident_links) >= 195 and all(
        link.meme_id == link.submission_id for link in confident_links
    )
    assert folder.load("linkage")["garbling"]["birth_dt"][
        "one day off"
    ] == pytest.approx(40 / 1460, rel=0.1)
    assert folder.load("linkage")["converged"]


def test_linkage_covers_exactly_the_submissions_rejected_by_member_matching(
    spark, messy_dir
):
    rejected = run_sql(
        f"SELECT submission_id FROM ({CLAIM_ADJUDICATION}) WHERE clcl_cur_sts = '11'",
        messy_dir,
    )
    assert_same_rows(
        models.member_linkage_model(spark, messy_dir).select("submission_id").toArrow(),
        rejected,
    )


def test_high_risk_procedure_on_later_line_increases_denial_risk(spark, folder):
    def make_lines(clcl_id: str, last_procedure: str) -> list[dict]:
        *other_lines, last_line = claim_lines(clcl_id, "30", "30", "40")
        return [*other_lines, last_line | dict(proc_cd=last_procedure)]

    procedures = {f"C{i}": "RISKY" if i % 2 else "X2" for i in range(200)}
    statuses = ("91" if (i % 2 == 1) != (i < 20) else "02" for i in range(200))
    history = [
        claim(id_, clcl_cur_sts=status, clcl_input_dt=days_ago(9))
        for id_, status in zip(procedures, statuses)
    ]
    lines = [
        row
        for entry in (procedures | {"risky": "RISKY", "plain": "X2"}).items()
        for row in make_lines(*entry)
    ]
    claims_df = make_df(spark, CLAIMS, *history, claim("risky"), claim("plain"))
    scored_df = denial_risk(claims_df, make_df(spark, CLAIM_LINES, *lines), NOW, folder)
    risk = dict(values(scored_df, "clcl_id", "denial_probability"))
    assert risk["plain"] < 0.2 and risk["risky"] > 0.8


def test_train_once_reruns_after_failure_and_rejects_different_parameters(
    spark, folder
):
    def fail_mid_training() -> None:
        folder.save("model", "half")
        raise ConnectionError

    with pytest.raises(ConnectionError):
        folder.train_once(fail_mid_training, train_before=NOW)
    folder.train_once(lambda: folder.save("model", "whole"), train_before=NOW)
    folder.train_once(fail_mid_training, train_before=NOW)
    assert ModelFolder(spark, folder.path).load("model") == "whole"
    with pytest.raises(FileExistsError, match="was trained with"):
        folder.train_once(fail_mid_training, train_before=days_ago(1))
