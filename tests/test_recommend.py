"""Device recommendations against a brute-force computation on a small log."""

import datetime as dt
import random
from collections import Counter, defaultdict

from showpulse import schemas
from showpulse.operators.plays import join_show_catalog
from showpulse.plans.recommend import recommend_for_devices

T = dt.datetime(2024, 1, 1)


def _brute_force(plays, shows, platforms, k):
    catalogue = defaultdict(list)
    for cid, sid, title in shows:
        catalogue[cid].append((title, sid))
    joined = [(d, m, show) for d, m, cid in plays for show in catalogue.get(cid, [])]
    charts = defaultdict(lambda: defaultdict(set))
    for d, m, show in joined:
        if d is None:
            continue
        for chart in ["global", str(m)] if m else ["global"]:
            charts[chart][show].add(d)
            if d in platforms:
                charts[f"{chart}@{platforms[d]}"][show].add(d)

    def ordered(chart):
        key = lambda s: (-len(chart[s]), s[1] is None, s[1] or 0, s[0] is None, s[0] or "")
        return sorted(chart, key=key)

    homes = {}
    for d in {d for d, _, _ in joined if d is not None}:
        counts = Counter(m for dd, m, _ in joined if dd == d and m)
        homes[d] = str(min(counts, key=lambda m: (-counts[m], m))) if counts else "global"
    out = {}
    for d, home in homes.items():
        seen = {s for dd, _, s in joined if dd == d}
        picks = []
        for chart in ([f"{home}@{platforms[d]}"] if d in platforms else []) + [home, "global"]:
            for s in ordered(charts[chart]):
                if s not in seen and s not in picks:
                    picks.append(s)
        out[d] = picks[:k]
    return out


def test_recommendations_equal_brute_force(spark):
    rng = random.Random(3)
    shows = [(c, c // 3 if c % 7 else None, f"Show {c // 3}" if c % 5 else None) for c in range(1, 40)]
    shows += [shows[4]]  # a repeated catalogue row
    plays = [(rng.choice([f"d{i}" for i in range(25)] + [None]), rng.choice([501, 502, 503, 0, None]),
              rng.randint(1, 45)) for _ in range(400)]
    log = spark.createDataFrame(
        [(i, d, f"s{i}", 60, c, 1000, T, None, m, T) for i, (d, m, c) in enumerate(plays)], schemas.PLAY_LOG)
    catalogue = spark.createDataFrame(shows, schemas.SHOW_CONTENT)
    platforms = {f"d{i}": i % 3 * 10 for i in range(20)}
    listed = spark.createDataFrame(list(platforms.items()), schemas.DEVICE_PLATFORMS)
    got = defaultdict(list)
    for r in sorted(recommend_for_devices(join_show_catalog(log, catalogue), listed, k=5).collect(), key=lambda r: r["rank"]):
        got[r.device_id].append((r.show_title, r.show_id))
    want = _brute_force(plays, shows, platforms, 5)
    assert dict(got) == {d: v for d, v in want.items() if v}
