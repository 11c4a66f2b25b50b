from __future__ import annotations

import random

from reelstat.plans.titles import similar_film_titles


def pieces(title):
    return {title[i:i + 3] for i in range(len(title) - 2)}


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(2)
    words = ["Star", "wars", "the", "Return", "of", "king", "éclair", "日本語版", "II"]
    titles = [" ".join(rng.choices(words, k=rng.randrange(1, 5))) + f" ({rng.randrange(1990, 1996)})" for _ in range(250)]
    titles += [None, "", "ab", "abc", " \tABC\n", "abcd", "aaaa", "aaaaa", *(t.replace("  ", " ")[:-2] + "x)" for t in titles[:60])]
    movies = [(str(i), t, 1) for i, t in enumerate(titles)]
    by_title = {}
    for i, t, _ in movies:
        t = " ".join((t or "").lower().split())
        if len(t) >= 3:
            by_title.setdefault(t, set()).add(i)
    df = spark.createDataFrame(movies * 2, "id string, title string, comedy int")
    for percent in (60, 75, 100):
        want = {}
        for a in by_title:
            for b in by_title:
                both, either = len(pieces(a) & pieces(b)), len(pieces(a) | pieces(b))
                if a < b and 100 * both >= percent * either:
                    want[a, b] = (sorted(by_title[a]), sorted(by_title[b]), both / either)
        found = similar_film_titles(df, percent).collect()
        assert len(found) == len(want) and {(r.title_a, r.title_b): tuple(r[2:]) for r in found} == want
    assert similar_film_titles(df.limit(0)).collect() == []


def test_common_pieces_are_compared_in_shares(spark, monkeypatch):
    monkeypatch.setattr("reelstat.plans.titles.SHARE_TITLES", 8)
    names = [f"the return of the king {a}{b} (1990)" for a in "abcdefgh" for b in "klmnop"]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(names)], "id string, title string")
    want = {(a, b) for a in names for b in names
            if a < b and 100 * len(pieces(a) & pieces(b)) >= 75 * len(pieces(a) | pieces(b))}
    found = [(r.title_a, r.title_b) for r in similar_film_titles(df).collect()]
    assert want and len(found) == len(want) and set(found) == want
