"""Test text statistics against a reference implementation and robust estimates against injected outliers."""

import re

import numpy as np
import pytest

from claimloom.llm import outliers, queries
from claimloom.llm.outliers import (
    STATISTICS,
    apply_quality_rules,
    chi_square_quantile,
    with_text_statistics,
)
from tests.llm.corpus import (
    assert_rows_pass_through,
    documents,
    random_text,
    sample_rows,
    with_edge_case_rows,
    write_documents,
)


def reference_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigram_starts = {}
    for i in range(len(words) - 2):
        trigram_starts.setdefault(tuple(words[i : i + 3]), []).append(i)
    repeated = {
        i + offset
        for starts in trigram_starts.values()
        if len(starts) > 1
        for i in starts
        for offset in range(3)
    }
    symbols, capitals = len(re.findall(r"[#*$%&|<>]", text)), len(
        re.findall("[A-Z]", text)
    )
    return [
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        len(lines),
        capitals,
    ]


def test_statistics_and_base_rules_handle_edge_cases(spark):
    passage = random_text(3, 15)
    rows = [(1, random_text(1, 49)), (2, random_text(2, 50))]
    rows += [
        (3, f"{passage} {random_text(4, 30)} {passage}"),
        (4, f"{passage} {random_text(4, 29)} {passage}"),
    ]
    rows = with_edge_case_rows(
        [
            *rows,
            (5, "a <b>\na <b>\n \n \na <b> \nA a a a a"),
            (6, random_text(6, 200_000)),
        ]
    )
    actual = apply_quality_rules(with_text_statistics(documents(spark, rows))).collect()
    assert_rows_pass_through(actual, rows)
    assert all(
        [row[name] for name in STATISTICS] == reference_statistics(row.text)
        for row in actual
    )
    assert {row.doc_id for row in actual if not row.base_failed} == {2, 3, 6, None}
    assert all(row.kept != row.base_failed == (row.distance is None) for row in actual)


def test_outliers_are_detected_per_group_without_masking(spark):
    def symbol_heavy_text(seed):
        return random_text(seed, 80).replace(" ", " ## ")

    rows = [(doc_id, random_text(doc_id, 80), "en", "news") for doc_id in range(80)]
    rows += [
        (doc_id, symbol_heavy_text(doc_id), "en", "news") for doc_id in range(100, 120)
    ]
    rows += [
        (doc_id, symbol_heavy_text(doc_id), None, None) for doc_id in range(200, 260)
    ]
    rows += [
        (300, random_text(300, 80), "en", "tiny"),
        (301, symbol_heavy_text(301), "en", "tiny"),
    ]
    rows += [(400, random_text(400, 80), "de", "copies")] * 60
    actual = apply_quality_rules(with_text_statistics(documents(spark, rows))).collect()
    assert {row.doc_id for row in actual if not row.kept} == {*range(100, 120), 301}


def test_robust_estimate_matches_reference_concentration_steps(spark):
    rng = np.random.default_rng(1)
    points = np.vstack(
        [
            rng.normal(size=(1600, 5)) @ rng.normal(size=(5, 5)),
            rng.normal(12, 1, (400, 5)),
        ]
    )
    rows = [(["all"], point) for point in points.tolist()]
    points_df = spark.createDataFrame(
        rows, "circles array<string>, point array<double>"
    )
    estimate = outliers._robust_estimates(points_df, 0.75).first()

    support = points[:1600]
    for _ in range(30):
        centered = points - support.mean(axis=0)
        support = points[
            np.argsort(
                (centered @ np.linalg.inv(np.cov(support.T)) * centered).sum(axis=1)
            )[:1500]
        ]
    assert estimate.center == pytest.approx(support.mean(axis=0), abs=0.1)
    whitening = np.zeros((5, 5))
    whitening[np.tril_indices(5)] = estimate.whitening
    is_outlier = np.square((points - estimate.center) @ whitening.T).sum(
        axis=1
    ) > chi_square_quantile(0.9999, 5)
    assert is_outlier[1600:].all() and not is_outlier[:1600].any()


def reference_mcd_estimate(points):
    """Compute the minimum covariance determinant (MCD) center and covariance of one group in memory."""
    variance_floors = np.diag(np.square([0.07, 0.035, 0.06, 0.16, 0.14]))
    consistency = 0.75 / outliers.chi_square_cdf(chi_square_quantile(0.75, 5), 7)
    results = []
    for center in (np.median(points.round(2), axis=0), points.mean(axis=0)):
        covariance = variance_floors
        log_det = 1e9
        prev_log_det = np.inf
        while prev_log_det - log_det >= 0.005:
            buckets = np.floor(
                100 * np.log1p(squared_distances(points, center, covariance))
            )
            n_closer = (buckets < buckets[:, None]).sum(axis=1)
            n_tied = (buckets == buckets[:, None]).sum(axis=1)
            weights = np.clip((0.75 * len(points) - n_closer) / n_tied, 0, 1)
            center = np.average(points, axis=0, weights=weights)
            covariance = (
                consistency
                * (weights * (points - center).T)
                @ (points - center)
                / weights.sum()
                + variance_floors
            )
            prev_log_det = log_det
            log_det = np.linalg.slogdet(covariance)[1]
        results.append((log_det, center, covariance))
    return min(results, key=lambda result: result[0])[1:]


def squared_distances(points, center, covariance):
    return ((points - center) @ np.linalg.inv(covariance) * (points - center)).sum(
        axis=1
    )


def test_distances_and_kept_flags_match_numpy_reference(spark, sample_dir):
    rows = [
        (row[0], row[2], row[3], reference_statistics(row[1]))
        for row in sample_rows(sample_dir)
    ]
    ids, langs, sources, counts = map(
        np.array, zip(*(row for row in rows if row[3][0] >= max(50, 2 * row[3][4])))
    )
    words, chars, symbols, duplicate_lines, repeated_words, lines, capitals = counts.T
    ratios = np.array(
        [
            symbols / chars,
            capitals / chars,
            duplicate_lines / lines,
            repeated_words / words,
        ]
    )
    points = np.column_stack([np.log(chars / words), *np.arcsin(np.sqrt(ratios))])

    def shrink_estimate(mask, prior):
        weight = mask.sum() ** 2 / (mask.sum() ** 2 + 25**2)
        return [
            weight * local + (1 - weight) * target
            for local, target in zip(reference_mcd_estimate(points[mask]), prior)
        ]

    expected, corpus_estimate = {}, reference_mcd_estimate(points)
    for lang, source in set(zip(langs, sources)):
        group_mask = (langs == lang) & (sources == source)
        estimate = shrink_estimate(
            group_mask, shrink_estimate(langs == lang, corpus_estimate)
        )
        expected |= zip(
            ids[group_mask], np.sqrt(squared_distances(points[group_mask], *estimate))
        )
    actual = (
        queries.quality_rules(spark, sample_dir).filter("NOT base_failed").collect()
    )
    assert {row.doc_id: row.distance for row in actual} == pytest.approx(
        expected, abs=1e-3
    )
    assert all(row.kept == (expected[row.doc_id] ** 2 <= 25.7448) for row in actual)


@pytest.mark.parametrize("size", [8, 49, 50])
def test_outlier_is_rejected_regardless_of_table_size(spark, size):
    rows = [
        (0, random_text(0, 80).replace(" ", " ## ")),
        *((doc_id, random_text(doc_id, 80)) for doc_id in range(1, size)),
    ]
    actual = apply_quality_rules(with_text_statistics(documents(spark, rows))).collect()
    assert [row.doc_id for row in actual if not row.kept] == [0]


def test_chi_square_quantiles_match_published_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)


def test_keeps_high_quality_and_rejects_low_quality_documents(spark, sample_dir):
    labels = {doc_id: label for doc_id, label, _ in sample_rows(sample_dir, "labels")}
    scored_rows = [
        row
        for row in queries.quality_rules(spark, sample_dir).collect()
        if not row.base_failed
    ]
    assert (
        np.mean([row.kept for row in scored_rows if labels.get(row.doc_id) == 1]) > 0.97
    )
    assert (
        np.mean([row.kept for row in scored_rows if labels.get(row.doc_id) == 0]) < 0.15
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.quality_rules(spark, write_documents(tmp_path, [])).collect() == []
