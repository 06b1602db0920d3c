"""People matched to profiles, and pairs of lawyers, against plain Python. Names in the small tables are made up."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F
from gleaner.plans import lawyers, news

PEOPLE = "article long, url string, lawyer_link array<string>, person_no int, person string"


def test_pairs_of_large_groups_are_whole(spark, monkeypatch):
    monkeypatch.setattr(lawyers, "TILE", 7)
    rows = [("big", f"m{i}") for i in range(60)] + [("two", "x"), ("two", "é"), ("one", "x"), (None, "x"), (None, "y")]
    got = lawyers.pairs_within(spark.createDataFrame(rows, "g string, m string"), "g", "m").collect()
    want = [(g, *sorted(p)) for g in ("big", "two") for p in combinations([m for h, m in rows if h == g], 2)]
    assert Counter(map(tuple, got)) == Counter(want)


def test_collaborations_equal_plain_python(spark, odd):
    links, days = {}, {}
    clean = news.clean_rows(spark, odd, "url", "lawyer_link", "datePublished").withColumn("day", news.publish_date(F.col("datePublished")))
    for r in clean.collect():
        found = {x for x in r["lawyer_link"] if x is not None}
        links.setdefault(r["url"], set()).update(found)
        days.setdefault(r["url"], []).extend([r["day"]] if r["day"] and found else [])
    pairs = {}
    for url, found in links.items():
        for pair in combinations(sorted(found), 2):
            pairs.setdefault(pair, []).append(days[url])
    want = {(*p, len(d), min(sum(d, []), default=None), max(sum(d, []), default=None)) for p, d in pairs.items()}
    got = [tuple(r) for r in lawyers.lawyer_collaborations(spark, odd).collect()]
    assert len(got) == len(want) and set(got) == want
