"""Plain-Python statements of the library's rules, for checking results."""

import ipaddress

import pandas as pd


def status_norm(v):
    """(status, normal form) of address text, by the standard library."""
    if v is None or (isinstance(v, float) and pd.isna(v)) or v == "":
        return ("missing", None)
    try:
        ipaddress.IPv4Address(v)
        return ("ipv4", None)
    except ValueError:
        pass
    s = v[1:-1] if v.startswith("[") and v.endswith("]") else v
    if any(ch not in "0123456789abcdefABCDEF:." for ch in s):
        return ("malformed", None)
    try:
        a = ipaddress.IPv6Address(s)
    except ValueError:
        return ("malformed", None)
    if a.ipv4_mapped is not None:
        return ("ipv4", None)
    return ("ok", a.exploded)


def to_int(norm):
    return int(norm.replace(":", ""), 16)


def from_int(n):
    return ipaddress.IPv6Address(n).exploded


def usable(rows):
    """Distinct usable ranges from (company_id, priority, start, end) rows."""
    out = set()
    for cid, p, s, e in rows:
        s1, n1 = status_norm(s)
        s2, n2 = status_norm(e)
        if s1 == "ok" and s2 == "ok" and n1 <= n2:
            out.add((cid, None if p is None or pd.isna(p) else int(p), n1, n2))
    return sorted(out, key=lambda r: (r[2], r[3], r[0], -1 if r[1] is None else r[1]))


def _rank(cid, p):
    return (p is None, 0 if p is None else p, cid)


def winner(addr, ranges):
    """(company_id, priority) owning ``addr`` (normal form), or None."""
    best = None
    for cid, p, s, e in ranges:
        if s <= addr <= e and (best is None or _rank(cid, p) < _rank(*best)):
            best = (cid, p)
    return best


def segments(ranges):
    """The segment map by sweeping every boundary."""
    bounds = sorted({to_int(s) for _, _, s, _ in ranges} | {to_int(e) + 1 for _, _, _, e in ranges})
    out, cur = [], None
    for x in bounds:
        w = winner(from_int(x), ranges) if x < 2 ** 128 else None
        if cur is not None and w == cur[1]:
            continue
        if cur is not None and cur[1] is not None:
            out.append((from_int(cur[0]), from_int(x - 1), cur[1][0], cur[1][1]))
        cur = (x, w)
    if cur is not None and cur[1] is not None:
        out.append((from_int(cur[0]), from_int(2 ** 128 - 1), cur[1][0], cur[1][1]))
    return out


def nsorted(rows):
    """Sort tuples that may hold None (None before any value)."""
    return sorted(rows, key=lambda r: tuple((x is not None, 0 if x is None else x) for x in r))
