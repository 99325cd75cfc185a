"""Plain-Python versions of the product rules, written independently of the
Spark code, used as the expected side in tests. They are slow and only
meant for small test tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict
from decimal import Decimal, ROUND_HALF_EVEN
from fractions import Fraction

FIELDS = ["location", "vehicles", "congestion_level", "current_speed", "freeflow_speed", "ratio", "confidence", "timestamp"]
_SPECIAL = {"NaN": float("nan"), "Infinity": float("inf"), "-Infinity": float("-inf")}
_ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")


def decode(value: bytes | None):
    """Return the decoded dict of eight fields, or None if not an object."""
    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for f in ("location", "congestion_level", "timestamp"):
        v = obj.get(f)
        out[f] = v if isinstance(v, str) else None
    v = obj.get("vehicles")
    out["vehicles"] = v if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31 else None
    for f in ("current_speed", "freeflow_speed", "ratio", "confidence"):
        v = obj.get(f)
        if isinstance(v, bool):
            out[f] = None
        elif isinstance(v, (int, float)):
            out[f] = float(v)
        elif isinstance(v, str) and v in _SPECIAL:
            out[f] = _SPECIAL[v]
        else:
            out[f] = None
    return out


def _lt(a, b):
    """Spark comparison: null -> None, NaN above every number."""
    if a is None:
        return None
    if math.isnan(a):
        return False
    return a < b


def _or(a, b):
    if a is True or b is True:
        return True
    if a is None or b is None:
        return None
    return False


def level(speed, ratio):
    if _or(_lt(speed, 12.0), _lt(ratio, 0.60)) is True:
        return "HIGH"
    if _or(_lt(speed, 20.0), _lt(ratio, 0.80)) is True:
        return "MEDIUM"
    return "LOW"


def reason(d):
    if d is None:
        return "not_json"
    if d["location"] is None or d["location"] == "":
        return "no_location"
    if d["vehicles"] is None or d["vehicles"] <= 0:
        return "bad_vehicles"
    if d["ratio"] is None:
        return "no_ratio"
    return None


def classify(messages):
    """messages: iterable of dicts with msg_partition, msg_offset, msg_ts,
    msg_value. Returns (readings, invalid)."""
    good, bad = [], []
    for m in messages:
        d = decode(m["msg_value"])
        r = reason(d)
        if r is None:
            row = {"msg_partition": m["msg_partition"], "msg_offset": m["msg_offset"], "msg_ts": m["msg_ts"], **d}
            row["sent_level"] = d["congestion_level"]
            row["congestion_level"] = level(d["current_speed"], d["ratio"])
            row["msg_value"] = bytes(m["msg_value"])
            good.append(row)
        else:
            bad.append({"msg_partition": m["msg_partition"], "msg_offset": m["msg_offset"], "reason": r})
    return good, bad


def parse_time(text):
    if not isinstance(text, str) or not _ISO.match(text):
        return None
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


def _null_first(x):
    return (0,) if x is None else (1, x)


def latest(rows, key, order, columns):
    """Per key, each column from the greatest row (by ``order``) where it is
    not null."""
    best = {}
    for r in rows:
        k = r[key]
        if k is None:
            continue
        o = order(r)
        slot = best.setdefault(k, {})
        for c in columns:
            if r[c] is None:
                continue
            if c not in slot or o > slot[c][0]:
                slot[c] = (o, r[c])
    return {k: {c: (v[c][1] if c in v else None) for c in columns} for k, v in best.items()}


def topic_order(r):
    return (_null_first(parse_time(r["timestamp"])), r["msg_ts"], r["msg_partition"], r["msg_offset"])


def split_csv(line):
    cells, cur, q, i = [], [], False, 0
    while i < len(line):
        ch = line[i]
        if q:
            if ch == "\\" and i + 1 < len(line):
                cur.append(line[i + 1])
                i += 2
                continue
            if ch == '"':
                q = False
            else:
                cur.append(ch)
        else:
            if ch == ",":
                cells.append("".join(cur))
                cur = []
            elif ch == '"':
                q = True
            else:
                cur.append(ch)
        i += 1
    cells.append("".join(cur))
    return cells


_NUM = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def num(text):
    return float(text) if text is not None and _NUM.match(text) else None


def log_readings(files, lines):
    """files: list of dicts; lines: list of dicts. Returns (rows, bad)."""
    by_file = defaultdict(list)
    for ln in lines:
        by_file[ln["file_path"]].append(ln)
    rows, bad = [], {}
    for f in files:
        p = f["file_path"]
        if not p.endswith(".csv") or f["size_bytes"] == 0:
            continue
        if p.startswith("output/") and f["committed"] is not True:
            continue
        ls = sorted(by_file.get(p, []), key=lambda x: x["line_no"])
        parsed = [(ln["line_no"], split_csv(ln["line"])) for ln in ls]
        header = None
        if parsed and parsed[0][0] == 1 and "location" in parsed[0][1]:
            header = parsed[0][1]
        if header is None and any(len(c) > 8 for _, c in parsed):
            bad[p] = len(ls)
            continue
        for no, cells in parsed:
            if header is not None and no == 1:
                continue
            rec = {}
            for pos, name in enumerate(FIELDS):
                if header is not None:
                    idx = header.index(name) if name in header else None
                else:
                    idx = pos
                v = cells[idx] if idx is not None and idx < len(cells) else None
                rec[name] = v if v != "" else None
            for n in ("vehicles", "current_speed", "freeflow_speed", "ratio", "confidence"):
                rec[n] = num(rec[n])
            if rec["vehicles"] is None:
                continue
            rec.update(file_path=p, line_no=no, modified_ts=f["modified_ts"])
            rows.append(rec)
    return rows, bad


def log_order(r):
    return (_null_first(parse_time(r["timestamp"])), r["modified_ts"], r["file_path"], r["line_no"])


def round_half_even(x, digits):
    """Round the exact binary value of x."""
    if x is None or math.isnan(x) or math.isinf(x):
        return x
    return float(Decimal(x).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_EVEN))


def exact_mean(values):
    vals = [Fraction(Decimal(repr(v))) for v in values if v is not None and not math.isnan(v)]
    if not vals:
        return None
    return sum(vals) / len(vals)


def round_fraction(q, digits):
    if q is None:
        return None
    d = Decimal(q.numerator) / Decimal(q.denominator)
    return float(d.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_EVEN))


def trend(rows, order, time_of, tick_seconds):
    """State means at every tick by simulation over time-sorted rows."""
    timed = [(time_of(r), order(r), r) for r in rows if time_of(r) is not None and r["location"] is not None]
    if not timed:
        return []
    timed.sort(key=lambda x: x[1])
    step = dt.timedelta(seconds=tick_seconds)
    epoch = dt.datetime(1970, 1, 1)

    def ceil_tick(t):
        us = (t - epoch) // dt.timedelta(microseconds=1)
        s = tick_seconds * 1_000_000
        return epoch + dt.timedelta(microseconds=-((-us) // s) * s)

    lo, hi = ceil_tick(timed[0][0]), ceil_tick(max(t for t, _, _ in timed))
    state, out, i, t = {}, [], 0, lo
    sums = {"vehicles": Fraction(0), "current_speed": Fraction(0)}
    counts = {"vehicles": 0, "current_speed": 0}
    while t <= hi:
        while i < len(timed) and timed[i][0] <= t:
            _, _, r = timed[i]
            s = state.setdefault(r["location"], {"vehicles": None, "current_speed": None})
            for c in ("vehicles", "current_speed"):
                v = r[c]
                if v is not None and not (isinstance(v, float) and math.isnan(v)):
                    if s[c] is not None:
                        sums[c] -= Fraction(Decimal(repr(s[c])))
                        counts[c] -= 1
                    s[c] = v
                    sums[c] += Fraction(Decimal(repr(v)))
                    counts[c] += 1
            i += 1
        vm = sums["vehicles"] / counts["vehicles"] if counts["vehicles"] else None
        sm = sums["current_speed"] / counts["current_speed"] if counts["current_speed"] else None
        out.append((t, round_fraction(vm, 1), round_fraction(sm, 1), len(state)))
        t += step
    return out


def triage(status, body):
    """(reason, current, freeflow, confidence) for one provider response."""
    if status is None:
        return "other", None, None, None
    if status >= 400:
        return "http_error", None, None, None
    if body is None:
        return "other", None, None, None
    try:
        obj = json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "other", None, None, None
    if not isinstance(obj, dict):
        return "other", None, None, None
    if "flowSegmentData" not in obj:
        return "missing_key", None, None, None
    seg = obj["flowSegmentData"]
    if not isinstance(seg, dict):
        return "other", None, None, None
    if "currentSpeed" not in seg or "freeFlowSpeed" not in seg:
        return "missing_key", None, None, None
    cur, ff = seg["currentSpeed"], seg["freeFlowSpeed"]
    for v in (cur, ff):
        if isinstance(v, bool) or not isinstance(v, (int, float)):
            return "other", None, None, None
    conf = seg.get("confidence", 1.0)
    if isinstance(conf, bool) or not isinstance(conf, (int, float)):
        conf = None
    return None, float(cur), float(ff), None if conf is None else float(conf)


def state_ticks(rows, order, time_of, tick_seconds, first_tick=None):
    """Per tick: (tick, high, medium, low, locations, speed mean, vehicle
    mean) of the state as of the tick, by simulation."""
    timed = sorted(((time_of(r), order(r), r) for r in rows if time_of(r) is not None and r["location"] is not None),
                   key=lambda x: x[1])
    if not timed:
        return []
    epoch = dt.datetime(1970, 1, 1)
    step = tick_seconds * 1_000_000

    def ceil_tick(t):
        us = (t - epoch) // dt.timedelta(microseconds=1)
        return epoch + dt.timedelta(microseconds=-((-us) // step) * step)

    lo = ceil_tick(timed[0][0]) if first_tick is None else first_tick(timed[0][0])
    hi = ceil_tick(max(t for t, _, _ in timed))
    state, out, i, t = {}, [], 0, lo
    while t <= hi:
        while i < len(timed) and timed[i][0] <= t:
            r = timed[i][2]
            s = state.setdefault(r["location"], {})
            for c in ("vehicles", "current_speed", "congestion_level"):
                v = r[c]
                if v is not None and not (isinstance(v, float) and math.isnan(v)):
                    s[c] = v
            i += 1
        levels = Counter(s.get("congestion_level") for s in state.values())
        sm = exact_mean([s.get("current_speed") for s in state.values()])
        vm = exact_mean([s.get("vehicles") for s in state.values()])
        out.append((t, levels["HIGH"], levels["MEDIUM"], levels["LOW"], len(state),
                    None if sm is None else float(sm), None if vm is None else float(vm)))
        t += dt.timedelta(microseconds=step)
    return out
