"""Strict JSON handling as native column expressions.

``try_parse_json`` accepts trailing text after the first value (``{"a":1} x``),
so a body is accepted only when it also parses wrapped in an array and as the
value of an object member.  The wrapped object is then unwrapped, so each body
is parsed twice in total and the parsed VARIANT is reused downstream.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space per RFC 8259: space, tab, line feed, carriage return.
JSON_WS = " \t\n\r"
_WS_RE = r"[ \t\r\n]*+"
_STRING_RE = r'"(?:[^"\\]++|\\.)*+"'


def enclosed_re(depth: int = 12) -> str:
    """Pattern of one step through what brackets enclose: plain text, a string or an inner pair of brackets.

    Inner pairs may nest to ``depth``.  Every repetition is possessive, so matching takes linear time.
    """
    plain = rf'[^"{{}}\[\]]++|{_STRING_RE}'
    step = f"(?:{plain})"
    for _ in range(depth - 1):
        step = rf"(?:{plain}|[{{\[]{step}*+[}}\]])"
    return step


# A member of an object after the one before: its name, and its value as written.
MEMBER_RE = (
    rf'(?s)\G{_WS_RE}[{{,]{_WS_RE}"((?:[^"\\]++|\\.)*+)"{_WS_RE}:{_WS_RE}'
    rf'([^"{{}}\[\], \t\r\n]++|{_STRING_RE}|[{{\[]{enclosed_re()}*+[}}\]]){_WS_RE}'
)


def _wrapped_object(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))


def _wrapped_array(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def strict_parse(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON value, else null."""
    wrapped = _wrapped_object(text)
    return F.when(_wrapped_array(text).isNotNull(), F.try_variant_get(wrapped, "$.v", "variant"))


def well_formed(parsed: Column) -> Column:
    """True when a :func:`strict_parse` result holds a value (JSON null included)."""
    return parsed.isNotNull()


def _lookup(keys: list[str], names: list[str], key: Column, default: str) -> Column:
    """``names[i]`` where ``key == keys[i]`` (all keys the same length), else ``default``.

    ``key`` is evaluated once: a CASE chain would evaluate it again in each
    later condition, and a map literal lookup is slower than a string search.
    """
    width = len(keys[0])
    haystack = " ".join(keys)
    pos = F.position(key, F.lit(haystack))
    index = F.when(pos > 0, (pos - 1) / (width + 1)).cast("int")
    return F.coalesce(F.get(F.array(*[F.lit(n) for n in names]), index), F.lit(default))


# First significant character of a JSON document, and the kind it starts.
FIRST_CHARS = ["{", "[", '"', "t", "f", "n"]
FIRST_CHAR_KINDS = ["object", "array", "string", "boolean", "boolean", "null"]
# Prefix of a VARIANT's type name, and the JSON kind it stands for; the other
# names (BIGINT, DECIMAL, DOUBLE, ...) are numbers.
VARIANT_PREFIXES = ["OBJ", "ARR", "STR", "BOO", "VOI"]
VARIANT_KINDS = ["object", "array", "string", "boolean", "null"]


def root_kind(text: Column) -> Column:
    """JSON kind of a well-formed document, read from its first significant character."""
    first = F.substring(F.ltrim(text, F.lit(JSON_WS)), 1, 1)
    return _lookup(FIRST_CHARS, FIRST_CHAR_KINDS, first, "number")


def value_kind(value: Column) -> Column:
    """JSON kind of a VARIANT value: object, array, string, number, boolean or null.

    Null when the value itself is absent (SQL null), so a missing member and a
    JSON ``null`` member stay distinguishable.
    """
    head = F.substring(F.schema_of_variant(value), 1, 3)
    return F.when(value.isNotNull(), _lookup(VARIANT_PREFIXES, VARIANT_KINDS, head, "number"))


def member_path(name: str) -> str:
    """VARIANT path of a top-level member, quoting the name."""
    if '"' in name:
        if "'" in name:
            raise ValueError(f"member name {name!r} cannot be addressed in a VARIANT path")
        return f"$['{name}']"
    return f'$["{name}"]'


def member(parsed: Column, name: str) -> Column:
    """The member ``name`` of an object VARIANT (null when absent or not an object)."""
    return F.try_variant_get(parsed, member_path(name), "variant")


def member_text(text: Column, name: Column) -> Column:
    """The member ``name`` of an object's text as written there, without white space outside strings.

    The last of several members of that name counts.  Null when none is found, which includes
    names written with escapes and values behind very deeply nested ones.
    """
    names = F.reverse(F.regexp_extract_all(text, F.lit(MEMBER_RE), F.lit(1)))
    values = F.reverse(F.regexp_extract_all(text, F.lit(MEMBER_RE), F.lit(2)))
    at = F.array_position(names, name).cast("int")
    value = F.when(at > 0, F.get(values, at - 1))
    return F.regexp_replace(value, F.lit(rf"({_STRING_RE})|[ \t\r\n]++"), F.lit("$1"))


def beside(value: Column, number: Decimal) -> tuple[Column, Column]:
    """A JSON number and a constant as decimals that compare exactly.

    The decimals have as many places as the constant's whole digits leave.
    The first is null for numbers with more whole digits than the constant,
    and both are for constants beyond 38 digits; compare those as doubles.
    """
    whole = number.adjusted() + 1
    if whole > 38:
        return F.lit(None), F.lit(None)
    kind = f"decimal(38,{38 - max(whole, 0)})"
    return F.try_variant_get(value, "$", kind), F.lit(format(number, "f")).cast(kind)


def as_double(value: Column) -> Column:
    return F.try_variant_get(value, "$", "double")


def string_member(parsed: Column, name: str) -> Column:
    """Text of a member when it is a JSON string, else null (no coercion)."""
    value = member(parsed, name)
    return F.when(value_kind(value) == "string", F.try_variant_get(value, "$", "string"))


def number_member(parsed: Column, name: str) -> Column:
    """A JSON number member as double, else null (no coercion from text)."""
    value = member(parsed, name)
    return F.when(value_kind(value) == "number", as_double(value))


def integer_member(parsed: Column, name: str) -> Column:
    """A JSON number member with no fractional part as bigint, else null."""
    value = member(parsed, name)
    return F.when(
        (value_kind(value) == "number") & is_whole_number(value), F.try_variant_get(value, "$", "bigint")
    )


def boolean_member(parsed: Column, name: str) -> Column:
    """A JSON boolean member, else null (the text "true" is not a boolean)."""
    value = member(parsed, name)
    return F.when(value_kind(value) == "boolean", F.try_variant_get(value, "$", "boolean"))


def is_whole_number(value: Column) -> Column:
    """A JSON number with no fractional part, of any size (``1.0``, ``1e2`` and ``1e20`` count)."""
    text = F.try_variant_get(value, "$", "string")
    return F.when(text.contains("E"), as_double(value) % 1 == 0).otherwise(text.rlike(r"^-?[0-9]+(\.0*)?$"))
