"""Feature voting: votes count the lists naming a feature, tiers follow votes, ranks are complete."""

from riskloom.plans import loan_stats


def test_feature_vote_consistency(spark, sf_mid):
    rows = loan_stats.feature_vote(spark, sf_mid, top_n=3).collect()
    assert sorted(r.feature for r in rows) == sorted(loan_stats.VOTE_FEATURES)
    assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))
    tiers = {0: "weak", 1: "candidate", 2: "supporting"}
    for r in rows:
        assert r.votes == len(r.lists)
        assert set(r.lists) <= {"pearson", "spearman", "mutual_information", "forest_importance"}
        assert r.tier == (tiers[r.votes] if r.votes < 3 else "core")
    by_rank = sorted(rows, key=lambda r: r.rank)
    assert all(a.votes >= b.votes for a, b in zip(by_rank, by_rank[1:]))
    # With top 3 lists of four kinds, at most 12 votes are cast.
    assert sum(r.votes for r in rows) <= 12
