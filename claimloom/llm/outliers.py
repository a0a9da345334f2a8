"""Quality filters: fixed thresholds on text statistics, plus robust outlier detection per language and source.

Each group is modeled by its minimum covariance determinant (MCD) estimate: the mean and covariance of its most
concentrated subset of documents, which is robust to outliers. The estimate is fitted with the concentration steps
(C-steps) of Rousseeuw and Van Driessen (1999), from two deterministic initializations. Each step is one partial
aggregation over all rows, so no group is ever collected into a single task. The estimates are held in a DataFrame, so
the number of groups is unbounded.

Estimates from small groups are unreliable. Each group estimate is therefore shrunk towards its language estimate, and
each language estimate towards the corpus estimate. The shrinkage decreases smoothly as the group grows.
"""

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    log1p,
    median,
    posexplode,
    sqrt,
    struct,
    to_json,
    when,
)
from xxhash import xxh64_intdigest

from claimloom.llm.documents import join_results, temp_column_name, with_text_results
from claimloom.llm.jobs import ship_library, stored
from claimloom.llm.words import (
    BETWEEN_SPACES,
    WHITE_SPACE,
    first_occurrences_mask,
    shingle_hashes,
    slabs,
    word_hashes,
)
from claimloom.operators.joins import lookup_join
from claimloom.sources.scratch import materialize, materialize_with_metric

STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
]
SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))

# Feature expressions, each mapped to its minimum standard deviation. Most clean documents have no symbols or repeats,
# so without these floors the covariance would be singular and a single "&" would give an infinite distance.
_FEATURES = {
    "ln(greatest(word_chars, 1) / n_words)": 0.07,
    "asin(sqrt(n_symbols / greatest(word_chars, 1)))": 0.035,
    "asin(sqrt(n_capitals / greatest(word_chars, 1)))": 0.06,
    "asin(sqrt(n_dup_lines / n_lines))": 0.16,
    "asin(sqrt(n_repeat_words / n_words))": 0.14,
}
_NUM_FEATURES = len(_FEATURES)
_TRIL_INDICES = list(zip(*np.tril_indices(_NUM_FEATURES)))
# Each C-step aggregates rows into log-scale distance bins; this is the number of bins per factor of e.
_DISTANCE_BINS = 100
# An estimate has converged once a step reduces its log-determinant by less than this.
_TOLERANCE = 0.005
_WHITENING_SCHEMA = "center array<double>, whitening array<double>"
_ESTIMATE_SCHEMA = f"peers string, start int, {_WHITENING_SCHEMA}, size double, log_det double, settled boolean"


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns, all 0 for null or empty text. Words are split on ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_symbols`` counts ``SYMBOLS`` and ``n_capitals`` counts A-Z.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words``
    counts words covered by a trigram that occurs more than once. Lines and trigrams are compared by 64-bit hash.
    """
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    return with_text_results(docs, schema, lambda: _chunk_statistics)


def _chunk_statistics(texts: list[bytes]) -> zip:
    return zip(
        *map(_text_statistics, texts, word_hashes(texts, BETWEEN_SPACES, lower=False))
    )


def _text_statistics(text: bytes, words: np.ndarray) -> tuple[int, ...]:
    lines = (
        line
        for chunk in slabs(text, before=b"\n")
        for line in chunk.split(b"\n")
        if line.strip()
    )
    line_hashes = np.sort(np.fromiter(map(xxh64_intdigest, lines), np.uint64))
    return (
        len(words),
        len(text.translate(None, WHITE_SPACE + _UTF8_CONTINUATIONS)),
        len(text) - len(text.translate(None, SYMBOLS)),
        np.count_nonzero(~first_occurrences_mask(line_hashes)),
        _count_repeated_words(shingle_hashes(words, 3)),
        len(line_hashes),
        len(text) - len(text.translate(None, _CAPITALS)),
    )


def _count_repeated_words(trigram_hashes: np.ndarray) -> int:
    repeated = np.sort(trigram_hashes)
    repeated = repeated[
        ~first_occurrences_mask(repeated) & first_occurrences_mask(repeated, 2)
    ]
    if not len(repeated):
        return 0
    is_repeated = (
        repeated.take(repeated.searchsorted(trigram_hashes), mode="clip")
        == trigram_hashes
    )
    return np.count_nonzero(np.convolve(is_repeated, [True] * 3))


def apply_quality_rules(
    df: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    support: float = 0.75,
    confidence: float = 0.9999,
    half_weight_rows: float = 25,
) -> DataFrame:
    """Evaluate the quality rules on rows with ``lang``, ``source`` and ``STATISTICS`` columns.

    The input is read twice, so materialize it first.

    Adds ``base_failed`` (too few words, or too many repeated words), ``distance`` and ``kept``. ``distance`` is the
    Mahalanobis distance from the most concentrated ``support`` fraction of the row's peer group. A row is kept if its
    distance is within the ``confidence`` quantile for normally distributed data. Rows that fail the base rules get a
    null distance and are excluded from fitting. Duplicate rows each count, and a null language or source is treated
    as a regular value.

    A peer group is the rows with the same language and source. An estimate from ``n`` rows gets the weight
    ``n**2 / (n**2 + half_weight_rows**2)`` when averaged with its language estimate. Language estimates are weighted
    against the corpus estimate in the same way.
    """
    failed = expr(
        f"n_words < {max(min_words, 1)} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    features = when(~failed, expr(f"array({', '.join(_FEATURES)})"))
    group_keys = [
        _peer_group_key("lang", "source"),
        _peer_group_key("lang"),
        _peer_group_key(),
    ]
    points = df.filter(~failed).select(
        array(*group_keys).alias("circles"), features.alias("point")
    )
    estimates = _shrunken(
        points.select("circles").distinct(),
        _robust_estimates(points, support),
        half_weight_rows,
    )
    features_col = temp_column_name()
    threshold = math.sqrt(chi_square_quantile(confidence, _NUM_FEATURES))

    def compute_distance(estimate: Column) -> dict[str, Column]:
        return {
            "distance": sqrt(
                _squared_distance(
                    col(features_col), estimate["center"], estimate["whitening"]
                )
            )
        }

    scored = join_results(
        df.withColumns({"base_failed": failed, features_col: features}),
        {"peers": group_keys[0]},
        estimates,
        compute_distance,
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("distance") <= threshold)
    ).drop(features_col)


def _peer_group_key(*group_cols: str) -> Column:
    return to_json(
        array(*(col(name).cast("string") for name in group_cols)).cast("array<string>")
    )


def _squared_distance(point: Column, center: Column, whitening: Column) -> Column:
    """Return the squared Mahalanobis distance of ``point`` from ``center``.

    ``whitening`` is the lower triangle of the inverse Cholesky factor of the covariance, in row-major order.
    """
    centered = [point[axis] - center[axis] for axis in range(_NUM_FEATURES)]
    whitened = [0] * _NUM_FEATURES
    for index, (row, column) in enumerate(_TRIL_INDICES):
        whitened[row] += whitening[index] * centered[column]
    return sum(F.pow(value, 2) for value in whitened)


@stored
def _robust_estimates(points: DataFrame, support: float) -> DataFrame:
    """Fit each peer group from both initializations and return the estimate with the lowest determinant.

    Iteration always terminates: it continues only while the determinant decreases, and the standard deviation floors
    bound the determinant from below.
    """
    ship_library(points.sparkSession)
    points = materialize(points).select(explode("circles").alias("peers"), "point")
    estimates, num_unconverged = materialize_with_metric(_starts(points), count("*"))
    while num_unconverged:
        updated = _run_concentration_step(
            points, estimates.filter("NOT settled"), support
        )
        estimates = updated.unionByName(estimates.filter("settled"))
        estimates, num_unconverged = materialize_with_metric(
            estimates, count_if(~col("settled"))
        )
    best = F.min(struct("log_det", "start", "center", "whitening", "size")).alias(
        "best"
    )
    return (
        estimates.groupBy("peers")
        .agg(best)
        .select("peers", "best.center", "best.whitening", "best.size")
    )


@stored
def _shrunken(
    groups: DataFrame, estimates: DataFrame, half_weight_rows: float
) -> DataFrame:
    """Shrink each group's estimate towards its parent groups. ``circles`` lists the group keys, most specific first."""

    def shrink(levels: pa.Table) -> pa.Table:
        center = covariance = 0
        for depth, level in enumerate(
            levels.sort_by([("level", "descending")]).to_pylist()
        ):
            whitening = np.zeros((_NUM_FEATURES, _NUM_FEATURES))
            whitening[np.tril_indices(_NUM_FEATURES)] = level["whitening"]
            weight = (
                level["size"] ** 2 / (level["size"] ** 2 + half_weight_rows**2)
                if depth
                else 1
            )
            center = weight * np.array(level["center"]) + (1 - weight) * center
            covariance = (
                weight * np.linalg.inv(whitening.T @ whitening)
                + (1 - weight) * covariance
            )
        whitening = np.linalg.inv(np.linalg.cholesky(covariance))[
            np.tril_indices(_NUM_FEATURES)
        ]
        return pa.table(
            {"peers": levels["group"][:1], "center": [center], "whitening": [whitening]}
        )

    levels = groups.select(
        col("circles")[0].alias("group"), posexplode("circles").alias("level", "peers")
    )
    return (
        lookup_join(levels, estimates, "peers", "inner")
        .groupBy("group")
        .applyInArrow(shrink, f"peers string, {_WHITENING_SCHEMA}")
    )


def _starts(points: DataFrame) -> DataFrame:
    """Build two initial estimates per group with diagonal covariance, centered on the median and on the mean.

    Rounding limits the number of distinct values the median aggregate has to track.
    """
    features = [col("point")[axis] for axis in range(_NUM_FEATURES)]
    centers = array(
        array(*(median(F.round(feature, 2)) for feature in features)),
        array(*map(avg, features)),
    )
    whitening = np.diag([1 / min_std for min_std in _FEATURES.values()])[
        np.tril_indices(_NUM_FEATURES)
    ]
    return (
        points.groupBy("peers")
        .agg(centers.alias("centers"))
        .select("peers", posexplode("centers").alias("start", "center"))
        .withColumns({"whitening": lit(whitening.tolist()), "log_det": lit(math.inf)})
        .withColumns({"size": lit(0.0), "settled": lit(False)})
    )


def _run_concentration_step(
    points: DataFrame, estimates: DataFrame, support: float
) -> DataFrame:
    """Run one C-step, refitting each estimate on the rows closest to it."""
    distance = _squared_distance(col("point"), col("center"), col("whitening"))
    moments = [
        "1D",
        *(f"point[{axis}]" for axis in range(_NUM_FEATURES)),
        *(f"point[{a}] * point[{b}]" for a, b in _TRIL_INDICES),
    ]
    bins = (
        lookup_join(points, estimates, "peers", "inner")
        .groupBy(
            "peers",
            "start",
            "log_det",
            floor(_DISTANCE_BINS * log1p(distance)).alias("shell"),
        )
        .agg(
            expr(f"array({', '.join(f'sum({moment})' for moment in moments)})").alias(
                "moments"
            )
        )
    )
    # Consistency correction: the central subset of a normal distribution underestimates the covariance by this factor.
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, _NUM_FEATURES), _NUM_FEATURES + 2
    )
    groups = bins.groupBy("peers", "start")
    return groups.applyInArrow(
        lambda group: _estimate_from_support(group, support, consistency_factor),
        _ESTIMATE_SCHEMA,
    )


def _estimate_from_support(
    bins: pa.Table, support: float, consistency_factor: float
) -> pa.Table:
    """Estimate the mean and covariance from the closest ``support`` fraction of rows.

    The bin at the cutoff gets a fractional weight, so tied rows are treated equally.
    """
    bins = bins.sort_by("shell")
    moments = (
        bins["moments"].combine_chunks().flatten().to_numpy().reshape(len(bins), -1)
    )
    counts = moments[:, 0]
    weights = np.clip((support * counts.sum() - np.cumsum(counts)) / counts + 1, 0, 1)
    means = weights @ moments / (weights @ counts)
    center = means[1 : _NUM_FEATURES + 1]
    second_moments = np.zeros((_NUM_FEATURES, _NUM_FEATURES))
    second_moments[np.tril_indices(_NUM_FEATURES)] = second_moments.T[
        np.tril_indices(_NUM_FEATURES)
    ] = means[_NUM_FEATURES + 1 :]
    variance_floors = np.diag(np.square(list(_FEATURES.values())))
    cholesky_factor = np.linalg.cholesky(
        consistency_factor * (second_moments - np.outer(center, center))
        + variance_floors
    )
    log_det = 2 * np.log(np.diag(cholesky_factor)).sum()
    return pa.table(
        {
            "peers": bins["peers"][:1],
            "start": bins["start"][:1],
            "center": [center],
            "whitening": [
                np.linalg.inv(cholesky_factor)[np.tril_indices(_NUM_FEATURES)]
            ],
            "size": [counts.sum()],
            "log_det": [log_det],
            "settled": [bins["log_det"][0].as_py() - log_det < _TOLERANCE],
        }
    )


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the power series of the incomplete gamma function."""
    shapes = (dof / 2 + term for term in range(400))
    return sum(
        math.exp(shape * math.log(value / 2) - value / 2 - math.lgamma(shape + 1))
        for shape in shapes
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 400.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high
