"""Decode raw start-up records into typed log rows, with a reject output."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconspark.functions.json import event_millis, parse_framed, record_of
from beaconspark.functions.time import log_date, log_hour, with_date_hour
from beaconspark.schemas import LOG_FIELDS, TEXT_FIELDS


class Decoded(NamedTuple):
    valid: DataFrame
    rejected: DataFrame


_FRAMED = "_framed"
_PARSED = "_parsed"
_TS = "_ts"
_OK = "_ok"


def mark_records(raw: DataFrame, value: str = "value") -> DataFrame:
    """Parse each record once and flag whether it can become a log row.

    ``inline`` makes the parsed record a column that later filters and
    projections read, instead of an expression that each would evaluate again.
    """
    framed = raw.select("*", F.inline(F.array(F.struct(parse_framed(value).alias(_FRAMED)))))
    parsed = framed.withColumn(_PARSED, record_of(F.col(_FRAMED), value)).drop(_FRAMED)
    parsed = parsed.withColumn(_TS, event_millis(F.col(_PARSED), F.col(value)))
    ok = F.col(_PARSED)["mid"].isNotNull() & F.col(_TS).isNotNull()
    return parsed.withColumn(_OK, F.coalesce(ok, F.lit(False)))


def valid_rows(marked: DataFrame, keep: tuple[str, ...] = (), tz: str = "UTC") -> DataFrame:
    """Typed log rows of the accepted records; ``logDate``/``logHour`` come from ``ts``."""
    fields = [F.col(_PARSED)[name].alias(name) for name in TEXT_FIELDS]
    rows = (marked.where(F.col(_OK))
            .select(*keep, *fields, F.col(_TS).alias("ts")))
    return with_date_hour(rows, tz).select(*keep, *LOG_FIELDS)


def all_records(marked: DataFrame, keep: tuple[str, ...] = ("rec_id", "value"), tz: str = "UTC") -> DataFrame:
    """Every record with its validity flag ``ok`` and, when valid, its typed ``log`` struct."""
    fields = [F.col(_PARSED)[name].alias(name) for name in TEXT_FIELDS]
    log = F.struct(*fields[:8], log_date(F.col(_TS), tz).alias("logDate"), log_hour(F.col(_TS), tz).alias("logHour"),
                   F.col(_TS).alias("ts"))
    return marked.select(*keep, F.col(_OK).alias("ok"), F.when(F.col(_OK), log).alias("log"))


def rejected_rows(marked: DataFrame, keep: tuple[str, ...] = ("value",)) -> DataFrame:
    return marked.where(~F.col(_OK)).select(*keep)


def decode_logs(raw: DataFrame, value: str = "value", keep: tuple[str, ...] = (),
                reject_keep: tuple[str, ...] | None = None, tz: str = "UTC") -> Decoded:
    """Split raw records into typed log rows and rejected records.

    ``keep`` names raw columns (such as a record id) carried into the valid
    rows; ``reject_keep`` those carried into the rejects, by default ``keep``
    plus the value. Every record lands in exactly one of the two outputs.
    """
    marked = mark_records(raw, value)
    if reject_keep is None:
        reject_keep = (*keep, value)
    return Decoded(valid_rows(marked, keep, tz), rejected_rows(marked, reject_keep))
