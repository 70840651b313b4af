"""Pairs of accounts are scored by models that never saw their verdict, and well enough to merge by."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from plumbline.plans.accounts import account_match_candidates
from plumbline.plans.matching import FEATURES, PAIR, compare, latest_verdicts, score_account_matches, score_pairs
from plumbline.sources import Extracts


def chance_to_outscore(same: list[float], different: list[float]) -> float:
    return sum((a > b) + (a == b) / 2 for a, b in itertools.product(same, different)) / (len(same) * len(different))


def test_scores_rank_reviewed_pairs_as_well_as_shared_contacts(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = {(r.account_id_a, r.account_id_b): r for r in score_account_matches(spark, folder).collect()}
    candidates = {tuple(r) for r in account_match_candidates(spark, folder).select(*PAIR).collect()}
    verdicts = {(r.account_id_a, r.account_id_b): r.verdict for r in latest_verdicts(Extracts(spark, folder).match_reviews).collect()}
    assert scored.keys() == candidates | verdicts.keys()
    assert all(r.verdict == verdicts.get(pair) and 0 <= r.match_score <= 1 for pair, r in scored.items())
    same, different = ([p for p, v in verdicts.items() if v is kind] for kind in (True, False))
    assert min(len(same), len(different)) >= 100
    reached = chance_to_outscore([scored[p].match_score for p in same], [scored[p].match_score for p in different])
    assert reached >= chance_to_outscore([p in candidates for p in same], [p in candidates for p in different]) - 0.03


def _pairs(spark, rows):
    return spark.createDataFrame([(a, b, v, *f) for a, b, v, f in rows], "account_id_a long, account_id_b long, verdict boolean, "
                                 + ", ".join(f"{f} int" for f in FEATURES))


def test_a_verdict_does_not_change_its_own_score(spark):
    rows = [(i, i + 1, i % 3 == 0, [int(i % 3 == 0), int(i % 3 > 0)] * (len(FEATURES) // 2)) for i in range(60)]
    before = {r.account_id_a: r.match_score for r in score_pairs(_pairs(spark, rows)).collect()}
    for flipped in (0, 7):
        changed = [(a, b, not v if a == flipped else v, f) for a, b, v, f in rows]
        after = {r.account_id_a: r.match_score for r in score_pairs(_pairs(spark, changed)).collect()}
        assert after[flipped] == pytest.approx(before[flipped], abs=1e-9)
        assert any(abs(after[a] - before[a]) > 1e-4 for a in before)


@pytest.mark.parametrize("verdict", [None, True, False])
def test_pairs_are_scored_without_verdicts_or_with_one_kind_only(spark, verdict):
    agree, differ = ([int(f.startswith(s)) for f in FEATURES] for s in ("same", "other"))
    scores = {r.account_id_a: r.match_score for r in score_pairs(_pairs(spark, [(1, 2, verdict, agree), (3, 4, None, differ)])).collect()}
    assert 0 <= scores[3] < scores[1] <= 1
    assert score_pairs(_pairs(spark, [])).count() == 0


def test_accounts_are_compared_over_all_their_values(spark):
    values = spark.createDataFrame([(1, "email", "a"), (1, "email", "b"), (2, "email", "b"), (1, "name", "x"), (2, "name", "y"), (1, "city", "c")],
                                   "account_id long, kind string, value string")
    found = compare(spark.createDataFrame([(1, 2), (1, 9)], "account_id_a long, account_id_b long"), values)
    ones = {r.account_id_b: {f for f in FEATURES if r[f]} for r in found.collect()}
    assert ones == {2: {"same_email", "other_name"}, 9: set()}


def test_the_latest_review_counts_whichever_id_comes_first(spark):
    rows = [(1, 5, 6, True, 10), (2, 6, 5, False, 20), (3, 5, 6, True, 15), (4, 7, 7, True, 1), (5, 8, 9, False, 3), (6, 8, 9, True, 3)]
    reviews = spark.createDataFrame(rows, "review_id long, account_id_a long, account_id_b long, is_same boolean, t long").withColumn(
        "reviewed_at", F.timestamp_seconds("t"))
    assert sorted(map(tuple, latest_verdicts(reviews).collect())) == [(5, 6, False), (8, 9, True)]
