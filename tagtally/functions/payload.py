"""Column expressions that read a post out of a raw message payload.

A message value is bytes that should hold one UTF-8 JSON object. Only three
paths matter for counting: the top-level ``createdAt`` (epoch milliseconds),
``place.countryCode`` and the ``text`` of every ``hashtagEntities`` element.
The top-level integer ``id`` identifies a post across producer resends.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation next to the scan. Bad input never raises: under ANSI mode every
conversion that could fail uses a ``try_`` form and turns into null instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parse schema: only the fields that counting reads. ``createdAt`` may be a
# number or a string holding one; ``id`` is a bigint so only an integer token
# yields an identity.
POST_SCHEMA = (
    "createdAt:decimal(38,18), id:bigint, place:struct<countryCode:string>, "
    "hashtagEntities:array<struct<text:string>>"
)
AUTHOR_FIELD = "user:struct<id:bigint,followersCount:bigint>"
PROFILE_SCHEMA = "id:bigint, userId:bigint, followersCount:bigint"

# Strict JSON: no single quotes and no NaN/Infinity tokens.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z,
# the range of years a post time may fall in.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

# Rejection reasons, in the order they are tested.
REASONS = ("null_value", "not_json", "bad_created_at", "no_country", "no_tags")


def payload_text(value: Column) -> Column:
    """The payload as a string; null when the bytes are not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def parse_post(text: Column, fields: str = POST_SCHEMA) -> Column:
    """One strict parse of a payload, to be read by :func:`is_json_object` and :func:`post_of`.

    The payload is read as the first element of an array whose last element holds
    the payload's own hash. Text before, between or after JSON objects then
    either breaks the array or changes what it ends with, which a parse of the
    payload alone would not show.
    """
    mark = F.xxhash64(text)
    closed = F.concat(F.lit("["), text, F.lit(',{"id":'), mark.cast("string"), F.lit("}]"))
    return F.struct(F.from_json(closed, f"array<struct<{fields}>>", JSON_OPTIONS).alias("read"), mark.alias("mark"), text.alias("text"))


def is_json_object(parsed: Column) -> Column:
    """True when the parsed payload was exactly one JSON object; never null."""
    read = parsed["read"]
    whole = (F.size(read) == 2) & F.get(read, 0).isNotNull() & (F.get(read, 1)["id"] == parsed["mark"])
    return F.coalesce(whole, F.lit(False))


def post_of(parsed: Column) -> Column:
    """The post's fields (:data:`POST_SCHEMA`); null if the payload was no JSON object."""
    return F.when(is_json_object(parsed), F.get(parsed["read"], 0))


def raw_millis(parsed: Column) -> Column:
    """Epoch milliseconds from the post's ``createdAt``, fraction dropped.

    The wide decimal of :data:`POST_SCHEMA` keeps every digit of a time and its
    fraction. It also reads digits grouped by commas, which are no number, so
    quoted times with a comma are looked at again. Check the result with
    :func:`in_time_range`.
    """
    text = parsed["text"]
    grouped = text.rlike(r'"createdAt"\s*:\s*"[^"]*,') & F.get_json_object(text, "$.createdAt").contains(",")
    return F.when(~F.coalesce(grouped, F.lit(False)), post_of(parsed)["createdAt"].try_cast("bigint"))


def in_time_range(millis: Column) -> Column:
    """True when epoch milliseconds fall in years 1 to 9999."""
    return millis.between(MIN_EPOCH_MS, MAX_EPOCH_MS)


def tag_texts(parsed: Column) -> Column:
    """Non-null ``text`` values of the hashtag entities, in payload order.

    A list with an element that is no object does not fit the schema and comes
    back null; only then are its elements read one by one.
    """
    fitting = post_of(parsed)["hashtagEntities"]["text"]
    elements = F.from_json(parsed["text"], "hashtagEntities array<string>", JSON_OPTIONS)["hashtagEntities"]
    single = F.transform(elements, lambda e: F.get_json_object(e, "$.text"))
    texts = F.when(fitting.isNotNull() | ~is_json_object(parsed), fitting).otherwise(single)
    return F.filter(texts, lambda t: t.isNotNull())
