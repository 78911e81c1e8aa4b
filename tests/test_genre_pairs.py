"""Genre pairs against a brute-force count."""

from collections import defaultdict

from reelflow.plans.reports import genre_pair_cooccurrence


def test_genre_pairs(spark, scratch):
    rows = [("1", "b|a|a"), ("1", "a|b"), (" 01.0", "a|c| a"), ("x", "b|a"), (None, "c|d"), ("2", None), ("3", "a||null| "), ("4", "b|A|a")]
    spark.createDataFrame(rows, "movieId string, genres string").write.parquet(f"{scratch}/movies.parquet")
    movies, listings = defaultdict(set), defaultdict(int)
    for id_, genres in rows:
        found = sorted(set((genres or "").split("|")) - {"", " ", "null"})
        for i, a in enumerate(found):
            for b in found[i + 1 :]:
                listings[a, b] += 1
                movies[a, b] |= {int(float(id_))} if id_ not in (None, "x") else set()
    got = {(r.genre_a, r.genre_b): (r.n_movies, r.n_listings) for r in genre_pair_cooccurrence(spark, scratch).collect()}
    assert got == {pair: (len(movies[pair]), n) for pair, n in listings.items()}
