"""Regex dialect, calendar and RFC 3339 checks, and timestamp text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATE_TIME_RE = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[Tt]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?"
    r"([Zz]|[+-]([0-9]{2}):([0-9]{2}))\z"
)


# What ECMA-262 counts as white space (\s), and what its dot leaves out.
ECMA_SPACES = r"\t\n\x0B\f\r \u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000\uFEFF"
ECMA_LINE_ENDS = r"\n\r\u2028\u2029"
_OUTSIDE_CLASS = {
    "$": r"\z",
    ".": f"[^{ECMA_LINE_ENDS}]",
    r"\s": f"[{ECMA_SPACES}]",
    r"\S": f"[^{ECMA_SPACES}]",
    "[]": "(?!)",
    "[^]": "(?s:.)",
}
_INSIDE_CLASS = {"[": r"\[", "&": r"\&", r"\s": ECMA_SPACES, r"\S": f"[^{ECMA_SPACES}]"}
_REGEX_TOKEN = re.compile(r"\\.|\[\^?\]|.", re.DOTALL)


def ecma_to_java_regex(pattern: str) -> str:
    """Rewrite an ECMA-262 pattern for Java's engine (Spark's RLIKE).

    Java's ``$`` also matches before a final line break, its ``.`` and ``\\s``
    cover other characters, and inside a class it reads ``[`` and ``&&`` as
    set operators.
    """
    out = []
    in_class = False
    at = 0
    while at < len(pattern):
        token = _REGEX_TOKEN.match(pattern, at).group()
        if in_class and token[0] == "[":
            token = "["
        at += len(token)
        out.append((_INSIDE_CLASS if in_class else _OUTSIDE_CLASS).get(token, token))
        if token in ("[", "]"):
            in_class = token == "["
    return "".join(out)


def is_calendar_date(text: Column) -> Column:
    """Exactly ``YYYY-MM-DD`` naming a real day (``2026-02-30`` and ``2026-3-5`` fail)."""
    return F.coalesce(
        text.rlike(DATE_RE) & F.try_to_date(text, "yyyy-MM-dd").isNotNull(),
        F.lit(False),
    )


def is_rfc3339(text: Column) -> Column:
    """RFC 3339 date-time: real date, ``T``/``t``, hh:mm:ss, optional fraction, ``Z`` or offset."""

    def part(i: int) -> Column:
        return F.regexp_extract(text, DATE_TIME_RE, i)

    shaped = text.rlike(DATE_TIME_RE)
    hour, minute, second = part(2).cast("int"), part(3).cast("int"), part(4).cast("int")
    off = part(6)
    off_ok = F.upper(off).eqNullSafe("Z") | (
        (part(7).cast("int") <= 23) & (part(8).cast("int") <= 59)
    )
    return F.coalesce(
        shaped
        & F.try_to_date(part(1), "yyyy-MM-dd").isNotNull()
        & (hour <= 23)
        & (minute <= 59)
        & (second <= 59)
        & off_ok,
        F.lit(False),
    )


def rfc3339_timestamp(text: Column) -> Column:
    """The instant of an RFC 3339 text as a UTC timestamp, null when not RFC 3339."""
    return F.when(is_rfc3339(text), F.try_to_timestamp(F.upper(text)))


def rfc3339_text(ts: Column) -> Column:
    """UTC RFC 3339 text with the fraction's trailing zeros cut (no dot when zero)."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.regexp_replace(F.date_format(ts, "SSSSSS"), "0+$", "")
    return F.concat(base, F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit("")), F.lit("Z"))


def day_from_path(path: Column) -> Column:
    """Landing day from ``year=YYYY/month=MM/day=DD`` folders of a path, else null."""
    y = F.regexp_extract(path, r"(?:^|/)year=([0-9]{4})(?:/|$)", 1)
    m = F.regexp_extract(path, r"(?:^|/)month=([0-9]{1,2})(?:/|$)", 1)
    d = F.regexp_extract(path, r"(?:^|/)day=([0-9]{1,2})(?:/|$)", 1)
    return F.when(
        (y != "") & (m != "") & (d != ""),
        F.try_to_date(F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0")), "yyyy-MM-dd"),
    )
