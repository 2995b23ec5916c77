"""Reading loosely typed JSON payloads.

A payload is parsed once into ``map<string,string>``: a key that is absent is
missing from the map, an explicit JSON null is a present key with a null
value, numbers keep their text, nested objects keep their JSON text.  Typed
values are then read with ``try_cast`` so that numbers given as text convert
and anything unconvertible becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAYLOAD = "m"


def parse_object(payload) -> Column:
    """The payload as a map when it is a JSON object, else null."""
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.from_json(p, "map<string,string>")


def has(key: str, m: str = PAYLOAD) -> Column:
    return F.coalesce(F.map_contains_key(F.col(m), F.lit(key)), F.lit(False))


def raw(key: str, m: str = PAYLOAD) -> Column:
    return F.try_element_at(F.col(m), F.lit(key))


def as_double(key: str, m: str = PAYLOAD) -> Column:
    return F.expr(f"try_cast(try_element_at({m}, '{key}') AS DOUBLE)")


def as_int(key: str, m: str = PAYLOAD) -> Column:
    """Integer value; a fractional number truncates toward zero."""
    return F.expr(f"try_cast(try_cast(try_element_at({m}, '{key}') AS DOUBLE) AS INT)")


def as_timestamp(key: str, m: str = PAYLOAD) -> Column:
    """ISO text with 'T' or space, optional fraction and 'Z', read as UTC."""
    return F.expr(f"try_to_timestamp(try_element_at({m}, '{key}'))")


def is_bad(key: str, typed: Column, m: str = PAYLOAD) -> Column:
    """Present with a non-null value that does not convert."""
    return has(key, m) & raw(key, m).isNotNull() & typed.isNull()


def present_valid(key: str, typed: Column, m: str = PAYLOAD) -> Column:
    return has(key, m) & typed.isNotNull()


def default_if_absent(key: str, typed: Column, default, m: str = PAYLOAD) -> Column:
    """``default`` when the key is absent; the typed value (maybe null) otherwise."""
    return F.when(~has(key, m), F.lit(default)).otherwise(typed)
