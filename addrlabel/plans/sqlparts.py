"""Shared pieces of the DuckDB reference SQL.

The reference SQL states what a job returns in plain SQL over the tables
(registered as views under their names).  It shares no code with the Spark
jobs: addresses are validated with the same RFC grammar but expanded with
DuckDB list functions.
"""

from __future__ import annotations

from addrlabel.functions.address import IPV4_PATTERN, IPV6_PATTERN


def _full_match(pattern: str) -> str:
    # RE2 full match: drop the \A ... \z anchors.
    body = pattern.removeprefix(r"\A").removesuffix(r"\z")
    return body.replace("'", "''")


_V6 = _full_match(IPV6_PATTERN)
_V4 = _full_match(IPV4_PATTERN)


def expanded(col: str) -> str:
    """SQL for the normal form of valid IPv6 text in ``col`` (null otherwise)."""
    t = f"lower(replace(replace({col}, '[', ''), ']', ''))"
    tail = f"regexp_extract({t}, '([0-9.]+)$', 1)"
    o = [f"CAST(string_split({tail}, '.')[{k}] AS INTEGER)" for k in (1, 2, 3, 4)]
    hexed = (f"CASE WHEN strpos({t}, '.') > 0 THEN regexp_replace({t}, '[0-9.]+$', '') || "
             f"printf('%x:%x', {o[0]} * 256 + {o[1]}, {o[2]} * 256 + {o[3]}) ELSE {t} END")
    left = f"split_part({hexed}, '::', 1)"
    right = f"split_part({hexed}, '::', 2)"
    n_left = f"(CASE WHEN {left} = '' THEN 0 ELSE len(string_split({left}, ':')) END)"
    n_right = f"(CASE WHEN {right} = '' THEN 0 ELSE len(string_split({right}, ':')) END)"
    zeros = f"rtrim(repeat('0:', 8 - {n_left} - {n_right}), ':')"
    full = (f"CASE WHEN strpos({hexed}, '::') > 0 THEN concat_ws(':', NULLIF({left}, ''), {zeros}, "
            f"NULLIF({right}, '')) ELSE {hexed} END")
    padded = f"array_to_string(list_transform(string_split({full}, ':'), lambda g: lpad(g, 4, '0')), ':')"
    return f"(CASE WHEN regexp_full_match({col}, '{_V6}') THEN {padded} END)"


def status(col: str, exp: str) -> str:
    """SQL for the status of ``col``, given its expansion column ``exp``."""
    return (f"(CASE WHEN {col} IS NULL OR {col} = '' THEN 'missing' "
            f"WHEN regexp_full_match({col}, '{_V4}') THEN 'ipv4' "
            f"WHEN {exp} IS NULL THEN 'malformed' "
            f"WHEN starts_with({exp}, '0000:0000:0000:0000:0000:ffff:') THEN 'ipv4' ELSE 'ok' END)")


def addressed(table: str, col: str, prefix: str) -> str:
    """SELECT of ``table`` plus ``<prefix>_status`` and ``<prefix>_norm`` for ``col``."""
    return (f"SELECT *, {status(col, prefix + '_x')} AS {prefix}_status, "
            f"CASE WHEN {status(col, prefix + '_x')} = 'ok' THEN {prefix}_x END AS {prefix}_norm "
            f"FROM (SELECT *, {expanded(col)} AS {prefix}_x FROM {table})")


# Events with ``ip_status``/``ip_norm``, and distinct usable ranges.
# The props map is left out: DuckDB rejects maps with repeated keys, which the
# stored tables may hold.
EVENT_COLS = "event_id, event_time, received_at, source_ip, visitor_id, site_id, event_type, url, user_agent"
EVENTS_CTE = (f"ev AS (SELECT * EXCLUDE (ip_x) FROM "
              f"({addressed(f'(SELECT {EVENT_COLS} FROM ip_events)', 'source_ip', 'ip')}))")
USABLE_CTE = (
    "rg_n AS (SELECT * FROM ("
    + addressed(f"({addressed('ip_ranges', 'ip_range_start', 's')})", "ip_range_end", "e")
    + ")), usable AS (SELECT DISTINCT company_id, company_priority, s_norm AS ip_range_start, "
      "e_norm AS ip_range_end FROM rg_n WHERE s_status = 'ok' AND e_status = 'ok' AND s_norm <= e_norm)"
)
# Winner of every distinct valid event address.
WINNERS_CTE = (
    "addrs AS (SELECT DISTINCT ip_norm AS source_ip FROM ev WHERE ip_status = 'ok'), "
    "winners AS (SELECT a.source_ip, u.company_id, u.company_priority FROM addrs a JOIN usable u "
    "ON a.source_ip BETWEEN u.ip_range_start AND u.ip_range_end "
    "QUALIFY row_number() OVER (PARTITION BY a.source_ip ORDER BY u.company_priority ASC NULLS LAST, "
    "u.company_id) = 1)"
)
LABELLED_CTE = (
    "labelled AS (SELECT ev.*, w.company_id FROM ev LEFT JOIN winners w ON ev.ip_norm = w.source_ip)"
)


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ", ".join(ctes) + " " + body
