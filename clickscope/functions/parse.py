"""Parsing of the raw text columns of the action log, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted action time layout: yyyy-MM-dd H:mm:ss with a one- or two-digit
# hour and two-digit minute and second. Anything else is not a time.
ACTION_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}\z"

# A piece of an id list that counts as an id: a whole number.
WHOLE_NUMBER_PATTERN = r"^[0-9]+\z"


def parse_action_time(text: Column) -> Column:
    """Parse an action time into ``timestamp_ntz``; NULL unless the text has
    exactly the accepted layout and names a real calendar date and time.

    Once the layout matches, every field sits at a fixed offset from the
    start or the end of the text (only the hour varies in width), so plain
    substrings pick the fields out. Range filters evaluate this expression
    more than once per row, so it avoids a regular-expression split.
    """
    year = F.substring(text, 1, 4).try_cast("int")
    month = F.substring(text, 6, 2).try_cast("int")
    day = F.substring(text, 9, 2).try_cast("int")
    hour = F.substring_index(F.substring(text, 12, 2), ":", 1).try_cast("int")
    minute = F.substring(text, -5, 2).try_cast("int")
    second = F.substring(text, -2, 2).try_cast("int")
    valid = text.rlike(ACTION_TIME_PATTERN) & (hour < 24) & (minute < 60) & (second < 60)
    return F.when(
        valid,
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second.cast("decimal(8,6)")),
    )


def json_object(text: Column, schema: str) -> Column:
    """One whole JSON object as ``schema``; NULL for single quotes, for text
    after the object and for anything else that is not one. The object is read
    as the only element of an array, because the parser stops at its end."""
    strict = {"allowSingleQuotes": "false"}
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{schema}>", strict)
    # A text that closes the array itself must fail too: it cannot also close an object around it.
    inside = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), f"struct<v:{schema}>", strict)["v"]
    return F.when((F.size(parsed) == 1) & inside.isNotNull(), F.get(parsed, F.lit(0)))


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` text into a date, NULL when it is not one."""
    return F.try_to_date(text, "yyyy-MM-dd")


def id_list_pieces(text: Column) -> Column:
    """The comma-separated pieces of an id list, each stripped of spaces."""
    return F.transform(F.split(text, ","), lambda piece: F.trim(piece))


def parse_id_list(text: Column) -> Column:
    """Comma-joined id text to ``array<bigint>``.

    Pieces are stripped of spaces; pieces that are not whole numbers (empty,
    ``n/a``, too large) are dropped; order and repeats are kept. No id left
    gives NULL.
    """
    ids = F.filter(
        F.transform(
            F.filter(id_list_pieces(text), lambda p: p.rlike(WHOLE_NUMBER_PATTERN)),
            lambda p: p.try_cast("bigint"),
        ),
        lambda i: i.isNotNull(),
    )
    return F.when(F.size(ids) > 0, ids)


def has_bad_id_piece(text: Column) -> Column:
    """True when a non-empty piece of the id list is not a whole number."""
    return F.coalesce(
        F.exists(
            id_list_pieces(text),
            lambda p: (p != "") & (~p.rlike(WHOLE_NUMBER_PATTERN) | p.try_cast("bigint").isNull()),
        ),
        F.lit(False),
    )


def empty_to_null(text: Column) -> Column:
    """The empty string becomes NULL; every other text is kept as is."""
    return F.when(text != "", text)


def join_ids(ids: Column) -> Column:
    """An id array as comma-joined text without spaces, NULL for NULL."""
    return F.array_join(F.transform(ids, lambda i: i.cast("string")), ",")


def ntz_epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a ``timestamp_ntz`` (no time zone
    involved, so the value is monotone in the wall-clock time)."""
    return F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), ts)
