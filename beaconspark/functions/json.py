"""Strict JSON decoding of start-up records and document bodies.

Start-up records: ``value`` must parse as one JSON object (white space around it
is allowed). Field names match exactly. ``mid`` must be present and non-null;
a JSON number is taken as its decimal text. ``ts`` must be a JSON integer or a
string of ASCII decimal digits. The other fields keep a JSON string as is and
any other scalar as its JSON text.

Document bodies: a body must parse as one JSON object whose ``id``, ``name``
and ``movie_name`` are strings or null and whose ``year`` is an integer or
null. The check uses Spark's variant type, which keeps each value's JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from beaconspark.schemas import TEXT_FIELDS

# The text is parsed as the first of two elements of an array. Anything after the
# value then breaks the array or changes its length, where a parser given the bare
# text would stop after the first value and ignore the rest. The second element
# holds a digest of the text, so a text cannot bring its own end of the array.
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _digest(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _framed(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(',{"~end":"'), _digest(text), F.lit('"}]'))


def _first_of(framed: Column, text: Column) -> Column:
    whole = (F.size(framed) == 2) & (F.get(framed, F.lit(1))["~end"] == _digest(text))
    return F.when(whole, F.get(framed, F.lit(0)))


# Every log field is read as text so that quoted numbers, numbers and strings all
# survive parsing; ``ts`` is validated afterwards.
_RECORD_DDL = ", ".join(f"`{name}`: string" for name in TEXT_FIELDS + ["ts", "~end"])


def parse_framed(value: Column | str) -> Column:
    """The record and the end mark as an array; :func:`record_of` takes the record out."""
    value = F.col(value) if isinstance(value, str) else value
    return F.from_json(_framed(value), f"array<struct<{_RECORD_DDL}>>", _STRICT)


def record_of(framed: Column, value: Column | str) -> Column:
    """Struct of the log fields as text, or null unless ``value`` was exactly one JSON object."""
    return _first_of(framed, F.col(value) if isinstance(value, str) else value)


def event_millis(parsed: Column, value: Column) -> Column:
    """The usable event time in epoch milliseconds, or null.

    Non-negative JSON integers and digit strings share the same text form.
    A negative text is accepted only when it was a JSON integer, which a second
    parse of that field as ``long`` tells apart from a quoted string; this
    branch runs only for such rows.
    """
    text = parsed["ts"]
    digits = F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("long"))
    negative = F.when(text.rlike(r"^-[0-9]+\z"), F.from_json(value, "ts long")["ts"])
    return F.coalesce(digits, negative)


_STRING_TYPES = ("STRING", "VOID")
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "VOID")


_BODY_FIELDS = {"id": "string", "name": "string", "movie_name": "string", "year": "bigint"}
_BODY_DDL = ", ".join(f"`{name}`: variant" for name in _BODY_FIELDS) + ", `~end`: string"


def parse_body(body: Column | str) -> Column:
    """The framed body with the collection's fields as variants; :func:`body_of` takes the body out.

    Other fields are skipped, whatever they hold.
    """
    body = F.col(body) if isinstance(body, str) else body
    return F.from_json(_framed(body), f"array<struct<{_BODY_DDL}>>", _STRICT)


def body_of(framed: Column, body: Column | str) -> Column:
    """Struct of the fields, or null unless ``body`` was exactly one JSON object."""
    return _first_of(framed, F.col(body) if isinstance(body, str) else body)


def body_is_accepted(parsed: Column) -> Column:
    """True when the body is an object with string/null text fields and integer/null year."""
    ok = parsed.isNotNull()
    for name, kind in _BODY_FIELDS.items():
        found = F.schema_of_variant(parsed[name])
        ok = ok & (found.isNull() | found.isin(*(_STRING_TYPES if kind == "string" else _INTEGER_TYPES)))
    return ok


def body_fields(parsed: Column) -> dict[str, Column]:
    """The typed body fields of an accepted body."""
    return {name: F.try_variant_get(parsed[name], "$", kind) for name, kind in _BODY_FIELDS.items()}
