"""Straightforward row-by-row models of the stateful rules, for checking the Spark jobs."""

from __future__ import annotations

import math

MIN_POSITIVE = 5e-324


def rise_alerts(rows, horizon=10_000, cancel_on_drop=True):
    """rows: iterable of (seq, vin, ts, v) -> set of (vin, alert_ms)."""
    by_vin = {}
    for seq, vin, ts, v in sorted(rows, key=lambda r: r[0]):
        if vin is None or ts is None or v is None or not math.isfinite(v):
            continue
        by_vin.setdefault(vin, []).append((ts, v))
    out = set()
    for vin, rs in by_vin.items():
        last = MIN_POSITIVE
        if cancel_on_drop:
            d = None
            for t, v in rs:
                if d is not None and d <= t:
                    out.add((vin, d))
                    d = None
                if v > last:
                    if d is None:
                        d = t + horizon
                else:
                    d = None
                last = v
            if d is not None:
                out.add((vin, d))
        else:
            pending, h = set(), None
            for t, v in rs:
                for d in sorted(x for x in pending if x <= t):
                    out.add((vin, d))
                    pending.discard(d)
                    h = None
                if v > last:
                    if h is None:
                        pending.add(t + horizon)
                        h = t + horizon
                else:
                    h = None
                last = v
            for d in pending:
                out.add((vin, d))
    return out


def lateness_firings(rows, size=15_000, delay=5_000, lateness=60_000):
    """rows: (seq, vin, ts, v) -> list of (vin, window_end, trigger_seq, min_seq, min_v)."""
    used = sorted(
        (r for r in rows if r[1] is not None and r[2] is not None and r[3] is not None
         and math.isfinite(r[3])),
        key=lambda r: r[0],
    )
    seen = None
    windows = {}  # (vin, end) -> {"min": (v, seq), "fired": bool}
    fires = []
    for seq, vin, ts, v in used:
        wm = None if seen is None else seen - delay
        end = ts - (ts % size) + size
        if wm is not None and wm >= end - 1 + lateness:
            pass
        else:
            w = windows.setdefault((vin, end), {"min": None, "fired": False})
            cand = (v, seq)
            if w["min"] is None or cand < w["min"]:
                w["min"] = cand
            if wm is not None and wm >= end - 1:
                fires.append((vin, end, seq, w["min"][1], w["min"][0]))
                w["fired"] = True
        seen = ts if seen is None else max(seen, ts)
        wm_after = seen - delay
        for (wv, we), w in windows.items():
            if not w["fired"] and we - 1 <= wm_after:
                fires.append((wv, we, seq, w["min"][1], w["min"][0]))
                w["fired"] = True
    for (wv, we), w in windows.items():
        if not w["fired"]:
            fires.append((wv, we, None, w["min"][1], w["min"][0]))
    return fires


def _int(text, lo=-(1 << 63), hi=(1 << 63) - 1):
    import re

    t = text.strip(" \t\r")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    n = int(t)
    return n if lo <= n <= hi else None


def _finite(text):
    import re

    t = text.strip(" \t\r")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    x = float(t)
    return x if math.isfinite(x) else None


def judge_line(value):
    """The line rules: (vin, ts, voltage, current, status) or a reject reason string."""
    parts = value.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    if value == "":
        parts = [""]
    if len(parts) < 5:
        return "too_few_fields"
    ts, v, c, st = _int(parts[1]), _finite(parts[2]), _finite(parts[3]), _int(parts[4], -32768, 32767)
    if ts is None:
        return "bad_timestamp"
    if v is None:
        return "bad_voltage"
    if c is None:
        return "bad_current"
    if st is None:
        return "bad_status"
    return (parts[0], ts, v, c, st)
