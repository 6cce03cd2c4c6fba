"""A plain-Python statement of the integer k-means, for checking the Spark one."""

import math
import statistics


def integer_points(profile_rows):
    cols = list(zip(*[(r[1], r[2], r[3]) for r in profile_rows]))
    stds = [statistics.stdev(c) if len(c) > 1 else None for c in cols]
    pts = {}
    for cid, *x in profile_rows:
        pts[cid] = tuple(
            math.floor(v / s * 10000 + 0.5) if s and s > 0 else 0 for v, s in zip(x, stds)
        )
    return pts


def _dist(p, c):
    return sum((a - b) ** 2 for a, b in zip(p, c))


def _means(groups, k):
    out = []
    for i in range(k):
        members = groups.get(i, [])
        out.append(tuple(sum(m[f] for m in members) // len(members) for f in range(3)) if members else None)
    return out


def _reseed(pts, own, centroids):
    empty = [i for i, c in enumerate(centroids) if c is None]
    if not empty:
        return centroids
    order = sorted(pts, key=lambda cid: (-own[cid], cid))
    filled = list(centroids)
    for i, cid in zip(empty, order):
        filled[i] = pts[cid]
    return filled


def _assign(pts, centroids):
    lab, dist = {}, {}
    for cid, p in pts.items():
        d, i = min((_dist(p, c), i) for i, c in enumerate(centroids) if c is not None)
        lab[cid], dist[cid] = i, d
    return lab, dist


def exact_kmeans(profile_rows, k=4, rounds=10):
    pts = integer_points(profile_rows)
    ms = [p[2] for p in pts.values()]
    lo, hi = min(ms), max(ms)
    bins = {cid: (k * (p[2] - lo)) // (hi - lo + 1) for cid, p in pts.items()}
    groups = {}
    for cid, b in bins.items():
        groups.setdefault(b, []).append(pts[cid])
    centroids = _means(groups, k)
    if any(c is None for c in centroids):
        own = {cid: _dist(pts[cid], centroids[b]) for cid, b in bins.items()}
        centroids = _reseed(pts, own, centroids)
    for _ in range(rounds):
        lab, dist = _assign(pts, centroids)
        groups = {}
        for cid, i in lab.items():
            groups.setdefault(i, []).append(pts[cid])
        centroids = _reseed(pts, dist, _means(groups, k))
    lab, _ = _assign(pts, centroids)
    return lab, centroids, pts
