"""Record-level expressions: JSON parsing and serialising, post times and archive folders, climb state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens import schemas

# JSON written by the archive and the flight feed keeps null fields, like the ingest it replaces.
JSON_KEEP_NULLS = {"ignoreNullFields": "false"}

# created_at as the post service writes it, 'Wed Dec 31 20:44:56 +0000 2025', without the weekday,
# which Spark can format but not parse; WEEKDAY tests it.
WEEKDAY = "^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
POST_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in_array(value) -> Column:
    """The text as the first of two array elements.

    Spark's parser stops at the end of the first value. Inside an array, text after that value is an
    error or changes the number of elements, so an array of two proves that the text is one value.
    """
    return F.concat(F.lit("["), _col(value), F.lit("\n,null]"))


def _any_type(kind: T.DataType) -> T.DataType:
    """The schema with strings and doubles read as variants, which remember their JSON type."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _any_type(f.dataType)) for f in kind.fields])
    return T.VariantType() if isinstance(kind, (T.StringType, T.DoubleType)) else kind


def _own_type(value: Column, kind: T.DataType) -> Column:
    """Undo ``_any_type``: variants that hold another JSON type become null."""
    if isinstance(kind, T.StructType):
        fields = F.struct(*(_own_type(value[f.name], f.dataType).alias(f.name) for f in kind.fields))
        return F.when(value.isNotNull(), fields)
    if isinstance(kind, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))
    if isinstance(kind, T.DoubleType):
        return F.when(F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.variant_get(value, "$", "double"))
    return value


def parse_json(value, schema: T.StructType) -> Column:
    """Parse a JSON text against a declared schema.

    Text that is not exactly one JSON object gives null; a field of the wrong JSON type is null alone,
    numbers in place of strings and strings in place of numbers included; of repeated fields the last counts; bare NaN and
    Infinity tokens are read as doubles.
    """
    parsed = F.from_json(_in_array(value), T.ArrayType(_any_type(schema)), {"allowSingleQuotes": "false"})
    # The one-element array gives the parsed value a name, so that it is computed once.
    whole = F.transform(F.array(parsed), lambda a: F.when(F.size(a) == 2, _own_type(F.get(a, 0), schema)))
    return F.get(whole, 0)


def is_valid_json(value) -> Column:
    """True when the text is one complete JSON document; repeated fields are allowed."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    elements = F.from_json(_in_array(value), "array<string>", strict)
    return F.coalesce(F.size(elements) == 2, F.lit(False))


def to_json_lines(struct_col: Column, doubles: Sequence[str] = ()) -> Column:
    """Serialise a struct as one JSON object per row, null fields kept.

    NaN and infinite numbers in the fields ``doubles`` are written as bare tokens, as ``parse_json`` reads
    them; Spark puts them in quotes. Inside a string every quote is escaped, so nothing else matches.
    """
    text = F.to_json(struct_col, JSON_KEEP_NULLS)
    return F.regexp_replace(text, f'"({"|".join(doubles)})":"(NaN|-?Infinity)"', '"$1":$2') if doubles else text


def post_time(created_at) -> Column:
    """Creation time of a post, or null when created_at does not parse."""
    text = _col(created_at)
    return F.when(text.rlike(WEEKDAY), F.try_to_timestamp(F.substring(text, 5, 1 << 20), F.lit(POST_TIME_FORMAT)))


def hour_parts(ts, tz: str = "UTC") -> list[Column]:
    """Zero-padded year, month, day and hour of a timestamp seen in time zone ``tz``.

    The session's own time zone plays no part.
    """
    local = F.convert_timezone(F.current_timezone(), F.lit(tz), _col(ts).cast("timestamp_ntz")).cast("string")
    parts = (("year", 1, 4), ("month", 6, 2), ("day", 9, 2), ("hour", 12, 2))
    return [F.substring(local, start, size).alias(name) for name, start, size in parts]


def vertical_state(rate, keep_null: bool = False) -> Column:
    """Climb state: 0 level, 1 climbing (NaN included), -1 descending.

    A null rate falls to the descending branch, as the original report does; ``keep_null`` keeps it
    null instead.
    """
    r = _col(rate)
    state = F.when(r == 0, F.lit(0)).when(r > 0, F.lit(1))
    if keep_null:
        return state.when(r.isNotNull(), F.lit(-1)).cast("int")
    return state.otherwise(F.lit(-1)).cast("int")


def slim_post(msg: Column) -> Column:
    """The archived form of a post: six top-level fields and five user fields."""
    return F.struct(
        msg["created_at"].alias("created_at"),
        msg["id"].alias("id"),
        msg["text"].alias("text"),
        msg["source"].alias("source"),
        msg["lang"].alias("lang"),
        msg["filter_level"].alias("filter_level"),
        F.struct(*[msg["user"][f.name].alias(f.name) for f in schemas.USER.fields]).alias("user"),
    )


def parse_flight(value) -> Column:
    """A flight record parsed from one JSON text line (see ``parse_json``)."""
    return parse_json(value, schemas.FLIGHT)


# The post time of a JSON body as DuckDB SQL ('EEE MMM dd HH:mm:ss Z yyyy', weekday skipped), for
# reference queries; null when it does not parse.
CREATED_AT_SQL = "try_strptime(substr(json_extract_string(value, '$.created_at'), 5), '%b %d %H:%M:%S %z %Y')"
