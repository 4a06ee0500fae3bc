"""Text clean-up, labels and packed-value parsing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space as Unicode defines it (tabs, newlines, no-break spaces).
_EDGE_SPACE_UNICODE = r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$"
# Leading or trailing ASCII white space.
_EDGE_SPACE = r"^\s+|\s+$"
# An optionally signed run of ASCII digits.
_INTEGER = r"^[+-]?[0-9]+$"

VACANT_PREFIX = "Vacant ("


def strip_unicode_space(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE_UNICODE, "")


def strip_space(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def strip_edges(c: Column, chars: str) -> Column:
    """Remove every leading and trailing occurrence of the characters in `chars`."""
    return F.btrim(c, F.lit(chars))


def blank_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def parse_int(text: Column) -> Column:
    """Integer value of an optionally signed ASCII digit run, trimmed; else null.

    Decimals, full-width digits, `n/a`, empty text and values beyond 32 bits give null.
    """
    t = strip_space(text)
    return F.when(t.rlike(_INTEGER), t.try_cast("int"))


def packed_left(value: Column) -> Column:
    """Integer before the first pipe of a packed "<rx>|<strips>" value."""
    return F.when(F.instr(value, "|") > 0, parse_int(F.substring_index(value, "|", 1)))


def packed_right(value: Column) -> Column:
    """Integer after the first pipe; a second pipe makes it unreadable."""
    pos = F.instr(value, "|")
    return F.when(pos > 0, parse_int(F.substr(value, pos + 1)))


def vacancy_label(parent: Column) -> Column:
    """`Vacant (<parent>)`, a null parent written as empty text."""
    return F.concat(F.lit(VACANT_PREFIX), F.coalesce(parent, F.lit("")), F.lit(")"))


def is_vacant(name: Column) -> Column:
    """True when a name carries the vacancy label; false for null."""
    return F.coalesce(name.startswith(VACANT_PREFIX), F.lit(False))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), where value is computed once however often `use` names it, also within lambda functions."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def json_object(text: Column, schema: str) -> Column:
    """A JSON text as the map type `schema`; null unless the whole text is one object.

    Read as the only element of an array, so that nothing may follow the object.
    """
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{schema}>", {"allowSingleQuotes": "false"})
    return once(parsed, lambda found: F.when(F.size(found) == 1, F.get(found, F.lit(0))))


def json_members(text: Column) -> Column:
    """The members of a JSON object as (name, kind, value), the last of each name; null if the text is none.

    value is the text of strings, numbers and truth values, and null for all else.
    """
    entries = F.map_entries(json_object(text, "map<string,variant>"))
    typed = F.transform(entries, lambda e: F.struct(e["key"].alias("name"), F.schema_of_variant(e["value"]).alias("kind"), e["value"].alias("value")))
    plain = F.transform(typed, lambda e: F.struct(e["name"].alias("name"), e["kind"].alias("kind"), F.when(
        ~e["kind"].rlike("^(?:OBJECT|ARRAY|VOID)"), F.try_variant_get(e["value"], "$", "string")).alias("value")))

    def latest(members: Column) -> Column:
        return F.filter(members, lambda e, i: ~F.exists(F.slice(members, i + 2, F.size(members)), lambda later: later["name"] == e["name"]))

    return once(plain, latest)


def json_member(text: Column, name: Column) -> Column:
    """The value of the member with exactly this name, by the rules of json_members."""
    return F.get(F.filter(json_members(text), lambda e: e["name"] == name), F.lit(0))["value"]
