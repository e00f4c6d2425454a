"""Slow, row-by-row Python versions of the log rules, used as independent oracles on small tables."""

from __future__ import annotations

import datetime as dt
import re

SITE = "http://www.coursehub.example/"
ID_TYPES = {"video", "code", "learn", "article"}
INTERNAL = "10.100.0.1"
UNKNOWN = "未知"
LONG_MAX = 2**63 - 1
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def ip_number(text: str | None) -> int | None:
    if text is None:
        return None
    parts = text.split(".")
    if len(parts) != 4:
        return None
    value = 0
    for p in parts:
        if not (1 <= len(p) <= 3) or not all("0" <= ch <= "9" for ch in p):
            return None
        if int(p) > 255:
            return None
        value = value * 256 + int(p)
    return value


def classify(referer: str) -> tuple[str, int | None]:
    pos = referer.find(SITE)
    if pos < 0:
        return "", 0
    rest = referer[pos + len(SITE):].replace('"', "").rstrip("/")
    segs = rest.split("/")
    if len(segs) < 2:
        return "", 0
    ctype = segs[0]
    if ctype not in ID_TYPES:
        return ctype, 0
    m = re.match(r"[0-9]+", segs[1])
    if not m:
        return ctype, 0
    n = int(m.group(0))
    return ctype, (n if n <= LONG_MAX else None)


def log_time(text: str) -> tuple[dt.date, str] | None:
    m = re.fullmatch(r"\[([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) [+-][0-9]{4}\]", text)
    if not m or m.group(2) not in MONTHS:
        return None
    dd, mon, yyyy, hh, mi, ss = m.groups()
    try:
        day = dt.date(int(yyyy), MONTHS.index(mon) + 1, int(dd))
    except ValueError:
        return None
    if int(hh) > 23 or int(mi) > 59 or int(ss) > 59:
        return None
    return day, f"{hh}:{mi}:{ss}"


def parse_line(line: str) -> tuple[str, dict | None]:
    """(reason, page view) of one line; reason is '' for a clean line."""
    tokens = line.split(" ")
    if len(tokens) < 12:
        return "short", None
    ip, url = tokens[0], tokens[11]
    if ip == INTERNAL or len(url) <= 10:
        return "dropped", None
    t = log_time(tokens[3] + " " + tokens[4])
    if t is None:
        return "time", None
    b = tokens[9]
    if not (b and all("0" <= ch <= "9" for ch in b)) or int(b) > LONG_MAX:
        return "bytes", None
    ctype, cid = classify(url)
    if cid is None:
        return "id", None
    return "", {"url": url, "content_type": ctype, "content_id": cid, "bytes": int(b), "ip": ip, "time": t[1], "day": t[0]}


def ip_dim(ranges: list[tuple], names: list[tuple]) -> list[tuple[int, int, str]]:
    """Disjoint (lo, hi, region) runs by the widest-range rule, from elementary segments."""
    by_code: dict[int, str] = {}
    for region, code in names:
        if code not in by_code or region < by_code[code]:
            by_code[code] = region
    usable = []
    for start, end, code in ranges:
        lo, hi = ip_number(start), ip_number(end)
        if lo is None or hi is None or lo > hi or code not in by_code:
            continue
        usable.append((lo, hi, by_code[code]))
    points = sorted({r[0] for r in usable} | {r[1] + 1 for r in usable})
    segments = []
    for a, b in zip(points, points[1:]):
        cover = [r for r in usable if r[0] <= a and r[1] >= b - 1]
        if cover:
            best = min(cover, key=lambda r: (-(r[1] - r[0]), r[2]))
            segments.append([a, b - 1, best[2]])
    runs: list[list] = []
    for seg in segments:
        if runs and runs[-1][1] + 1 == seg[0] and runs[-1][2] == seg[2]:
            runs[-1][1] = seg[1]
        else:
            runs.append(list(seg))
    return [tuple(r) for r in runs]


def region_of(ip: str, runs: list[tuple[int, int, str]]) -> str:
    n = ip_number(ip)
    if n is None:
        return UNKNOWN
    for lo, hi, region in runs:
        if lo <= n <= hi:
            return region
    return UNKNOWN
