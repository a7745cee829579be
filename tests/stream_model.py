"""A plain-Python model of micro-batch session windows, used as the expected result in tests.

It walks the batches in order: a batch's watermark is the greatest event time
of earlier batches minus the delay; rows whose time plus the gap is not after
it are dropped; kept rows merge into the key's open sessions; then sessions
the watermark has passed are emitted. Everything still open is emitted at the end.
"""

from __future__ import annotations

from collections import defaultdict


def simulate(rows, gap_us: int, delay_us: int, drop_behind: bool = False):
    """rows: dicts with key, t (micros), batch, complete (bool), pos (float or None), movie.

    A row may carry its own ``gap`` (micros), constant per key, as platforms do.
    A row with ``skip`` set moves the watermark but joins no session (a removed
    repeat); with ``drop_behind``, rows older than their batch's watermark are
    dropped as well (deduplication within the watermark).
    """
    by_batch = defaultdict(list)
    for r in rows:
        by_batch[r["batch"]].append(r)
    open_ = defaultdict(list)
    gaps = {}
    out, dropped = [], []
    max_t = None
    for b in sorted(by_batch):
        wm = None if max_t is None else max_t - delay_us
        touched = set()
        for r in by_batch[b]:
            if r.get("skip") or (drop_behind and wm is not None and r["t"] < wm):
                continue
            g = r.get("gap", gap_us)
            gaps[r["key"]] = g
            if wm is not None and r["t"] + g <= wm:
                dropped.append((r, wm))
                continue
            open_[r["key"]].append([r["t"], r["t"], 1, r["complete"], r["pos"], {r["movie"]}])
            touched.add(r["key"])
        for k in touched:
            merged = []
            for s in sorted(open_[k], key=lambda x: (x[0], x[1])):
                if merged and s[0] - merged[-1][1] <= gaps.get(k, gap_us):
                    m = merged[-1]
                    m[1] = max(m[1], s[1])
                    m[2] += s[2]
                    m[3] = m[3] or s[3]
                    m[4] = s[4] if m[4] is None else (m[4] if s[4] is None else max(m[4], s[4]))
                    m[5] |= s[5]
                else:
                    merged.append(s)
            open_[k] = merged
        if wm is not None:
            for k in list(open_):
                keep = []
                g = gaps.get(k, gap_us)
                for s in open_[k]:
                    (out if s[1] + g <= wm else keep).append((k, s) if s[1] + g <= wm else s)
                open_[k] = keep
        bmax = max(r["t"] for r in by_batch[b])
        max_t = bmax if max_t is None else max(max_t, bmax)
    for k, sessions in open_.items():
        out.extend((k, s) for s in sessions)
    return out, dropped
