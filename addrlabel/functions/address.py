"""Column expressions that validate, normalize and do arithmetic on IPv6 text.

Every function builds a Spark ``Column`` from built-in functions only, so the
work stays inside the JVM and whole-stage code generation.

The normal form is eight lower-case, four-digit hex groups joined by ``:``
(39 characters).  Every group has the same width, so comparing two normal forms
as text (binary collation) gives the same answer as comparing the 128-bit
addresses as numbers.  All range comparisons in this library rely on that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Address statuses.
MISSING = "missing"
IPV4 = "ipv4"
OK = "ok"
MALFORMED = "malformed"
STATUSES = (OK, MISSING, IPV4, MALFORMED)

LOWEST = "0000:0000:0000:0000:0000:0000:0000:0000"
HIGHEST = "ffff:ffff:ffff:ffff:ffff:ffff:ffff:ffff"
# Normal forms inside the IPv4-mapped block ::ffff:0:0/96 start with this.
MAPPED_PREFIX = "0000:0000:0000:0000:0000:ffff:"

_H16 = "[0-9A-Fa-f]{1,4}"
# A decimal octet 0-255 without leading zeros (RFC 3986 dec-octet).
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_LS32 = rf"(?:{_H16}:{_H16}|{_IPV4})"


def _rfc3986_ipv6_alternatives() -> list[str]:
    """The nine alternatives of the RFC 3986 ``IPv6address`` grammar rule."""

    def groups(n: int) -> str:
        return f"(?:{_H16}:){{{n}}}"

    def head(extra: int) -> str:
        # [ *extra( h16 ":" ) h16 ]
        return f"(?:(?:{_H16}:){{0,{extra}}}{_H16})?"

    return [
        f"{groups(6)}{_LS32}",
        f"::{groups(5)}{_LS32}",
        f"{head(0)}::{groups(4)}{_LS32}",
        f"{head(1)}::{groups(3)}{_LS32}",
        f"{head(2)}::{groups(2)}{_LS32}",
        f"{head(3)}::{_H16}:{_LS32}",
        f"{head(4)}::{_LS32}",
        f"{head(5)}::{_H16}",
        f"{head(6)}::",
    ]


_IPV6_BODY = "(?:" + "|".join(_rfc3986_ipv6_alternatives()) + ")"
# \A and \z anchor the whole text; '$' would also accept a trailing line break.
IPV6_PATTERN = rf"\A(?:{_IPV6_BODY}|\[{_IPV6_BODY}\])\z"
IPV4_PATTERN = rf"\A{_IPV4}\z"


def expand_valid(c: Column) -> Column:
    """Normal form of text already known to be valid IPv6 (see ``IPV6_PATTERN``).

    Steps: rewrite a dotted IPv4 tail as two hex groups; replace ``::`` by the
    missing zero groups; drop brackets; left-pad every group to four digits;
    lower-case.  Each step uses the previous one once and otherwise only the
    input column, so the expression stays small however often the optimizer
    copies it into filters.  The result is undefined for invalid text.
    """
    colons = F.length(c) - F.length(F.replace(c, F.lit(":"), F.lit("")))
    leading = c.rlike(r"\A\[?::").cast("int")
    trailing = c.rlike(r"::\]?\z").cast("int")
    dotted = F.instr(c, ".") > 0
    groups = colons - leading - trailing + dotted.cast("int")
    missing = F.lit(8) - groups
    zeros = F.substr(F.repeat(F.lit("0:"), missing), F.lit(1), missing * 2 - 1)
    # A dotted IPv4 tail becomes two hex groups.
    octets = F.split(F.regexp_extract(c, r"([0-9.]+)\]?\z", 1), r"\.")
    g7 = octets.getItem(0).try_cast("int") * 256 + octets.getItem(1).try_cast("int")
    g8 = octets.getItem(2).try_cast("int") * 256 + octets.getItem(3).try_cast("int")
    t = F.when(dotted, F.concat(F.regexp_replace(c, r"[0-9.]+(\]?)\z", ""),
                                F.hex(g7), F.lit(":"), F.hex(g8))).otherwise(c)
    t = F.replace(t, F.lit("::"), F.concat(F.lit(":"), zeros, F.lit(":")))
    t = F.replace(F.replace(t, F.lit("["), F.lit("")), F.lit("]"), F.lit(""))
    t = F.regexp_replace(t, r"\A:|:\z", "")
    # Pad each group: prefix three zeros, then keep the last four digits.
    t = F.replace(F.concat(F.lit(":"), t), F.lit(":"), F.lit(":000"))
    t = F.regexp_replace(t, r":0*([0-9a-fA-F]{4})(?=:|\z)", "$1:")
    return F.lower(F.regexp_replace(t, r":\z", ""))


def ip_status(c: Column, expanded: Column | None = None) -> Column:
    """Status of address text: ``ok``, ``missing``, ``ipv4`` or ``malformed``.

    ``missing`` is null or empty text.  ``ipv4`` is dotted-quad IPv4 text, or
    valid IPv6 text inside ``::ffff:0:0/96`` in any spelling.  ``ok`` is any
    other IPv6 text per RFC 4291 (eight groups of one to four hex digits in any
    case, or fewer with one ``::``, the last two optionally as a dotted quad,
    optionally inside one pair of square brackets).  Nothing is trimmed or
    resolved, so blanks, zone ids, prefix lengths, host names and non-ASCII
    digits make text ``malformed``.  ``expanded`` may pass a column holding
    ``expanded(c)`` (see ``with_address``) to avoid computing it again.
    """
    if expanded is None:
        expanded = expanded_or_null(c)
    return (
        F.when(c.isNull() | (c == ""), F.lit(MISSING))
        .when(c.rlike(IPV4_PATTERN), F.lit(IPV4))
        .when(expanded.isNull(), F.lit(MALFORMED))
        .when(expanded.startswith(MAPPED_PREFIX), F.lit(IPV4))
        .otherwise(F.lit(OK))
    )


def expanded_or_null(c: Column) -> Column:
    """Normal form of valid IPv6 text (mapped IPv4 included); null otherwise."""
    return F.when(c.rlike(IPV6_PATTERN), expand_valid(c))


def normal_form(c: Column) -> Column:
    """Normal form when the status is ``ok``, else null."""
    e = expanded_or_null(c)
    return F.when(~e.startswith(MAPPED_PREFIX), e)


def with_address(df, col: str, status_col: str, norm_col: str):
    """Add the status and the normal form (null unless ``ok``) of column ``col``.

    The expansion is computed once per row.  Its results leave through a
    one-row ``inline`` generator: the optimizer does not push filters on
    generated columns below a generator, so later filters on the status or the
    normal form read the computed values instead of repeating the expansion.
    """
    c = F.col(col)
    tmp = f"__{norm_col}_expanded"
    gen = f"__{norm_col}_parsed"
    df = df.withColumn(tmp, expanded_or_null(c))
    status = ip_status(c, F.col(tmp))
    parsed = F.struct(status.alias("s"), F.when(status == OK, F.col(tmp)).alias("n"))
    df = df.withColumn(gen, F.explode(F.array(parsed))).drop(tmp)
    return (df.withColumn(status_col, F.col(f"{gen}.s"))
            .withColumn(norm_col, F.col(f"{gen}.n")).drop(gen))


# ---------------------------------------------------------------------------
# Arithmetic on normal forms.  Results are normal forms again, or null when they
# would leave the address space.


def succ(c: Column) -> Column:
    """The next address (``c + 1``); null for the highest address."""
    pattern = r"\A(.*)([0-9a-e])([f:]*)\z"
    head = F.regexp_extract(c, pattern, 1)
    digit = F.regexp_extract(c, pattern, 2)
    rest = F.regexp_extract(c, pattern, 3)
    return F.when(
        c != HIGHEST,
        F.concat(head, F.translate(digit, "0123456789abcde", "123456789abcdef"),
                 F.translate(rest, "f", "0")),
    )


def pred(c: Column) -> Column:
    """The previous address (``c - 1``); null for the lowest address."""
    pattern = r"\A(.*)([1-9a-f])([0:]*)\z"
    head = F.regexp_extract(c, pattern, 1)
    digit = F.regexp_extract(c, pattern, 2)
    rest = F.regexp_extract(c, pattern, 3)
    return F.when(
        c != LOWEST,
        F.concat(head, F.translate(digit, "123456789abcdef", "0123456789abcde"),
                 F.translate(rest, "0", "f")),
    )


def prefix48(c: Column) -> Column:
    """The /48 network of a normal form: its first three groups."""
    return F.substring(c, 1, 14)


def _half_as_decimal(c: Column, first: int) -> Column:
    hexdigits = F.substring(F.regexp_replace(c, ":", ""), first, 16)
    return F.conv(hexdigits, 16, 10).cast("decimal(20,0)")


def span_size(start: Column, end: Column) -> Column:
    """Number of addresses in ``[start, end]`` as a double (128-bit safe)."""
    hi = _half_as_decimal(end, 1) - _half_as_decimal(start, 1)
    lo = _half_as_decimal(end, 17) - _half_as_decimal(start, 17)
    # Where the low half shrinks, borrow from the high half while both are exact.
    borrow = lo < 0
    hi = F.when(borrow, hi - 1).otherwise(hi).cast("double")
    lo = F.when(borrow, lo + F.lit(str(2**64)).cast("decimal(20,0)")).otherwise(lo).cast("double")
    return hi * F.lit(float(2**64)) + lo + F.lit(1.0)
