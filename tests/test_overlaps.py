"""Tests for overlapping stay detection against a brute-force pairwise comparison."""

from random import Random

from claimloom.operators.overlaps import find_overlapping_stays


def test_overlap_counts_and_longest_overlaps_match_brute_force(spark, many_tasks):
    rng, stays = Random(4), []
    for claim_number in rng.sample(range(10_000), 900):
        start, meme_id = rng.randrange(-20, 40), rng.choice([0, rng.randrange(150)])
        end = start + rng.choice([0, 1, rng.randrange(30)])
        stays.append((f"C{claim_number}", meme_id, rng.choice("AAAABBC"), start, end))

    expected = []
    for clcl_id, meme_id, prpr_id, start, end in stays:
        candidates = (
            stay for stay in stays if stay[1] == meme_id and stay[2] != prpr_id
        )
        negated_overlaps = [
            (max(start, other[3]) - min(end, other[4]) - 1, other[0])
            for other in candidates
        ]
        if overlaps := [entry for entry in negated_overlaps if entry[0] < 0]:
            expected.append(
                (
                    clcl_id,
                    meme_id,
                    prpr_id,
                    len(overlaps),
                    -min(overlaps)[0],
                    min(overlaps)[1],
                )
            )
    stays_df = spark.createDataFrame(
        stays, "clcl_id string, meme_id long, prpr_id string, low int, high int"
    )
    assert sorted(find_overlapping_stays(stays_df).collect()) == sorted(expected)
