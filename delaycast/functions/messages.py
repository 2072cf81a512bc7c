"""JSON payloads of the message topic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaycast.schemas import DECODED_SCHEMA, MESSAGE_FIELDS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_message(fields: list[str] = MESSAGE_FIELDS) -> Column:
    """One JSON object of text fields, in the given key order, as a string."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]))


def payload_text(value: Column | str = "value") -> Column:
    """The payload bytes as UTF-8 text, invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


#: A bare JSON number, with all that comes before it since the last one.
_BARE_NUMBER = (
    r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\(?s:.)[^"\\]*+)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=[\s,}\]])"
)
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(value: Column | str = "value") -> Column:
    """True if the payload bytes are valid UTF-8 holding exactly one JSON object."""
    return decode_message(value).isNotNull()


def decode_message(value: Column | str = "value") -> Column:
    """Struct of the declared keys as text; null unless the payload is one valid JSON object.

    Keys match case-sensitively, extra keys are ignored, a JSON number or boolean
    becomes its JSON text as written, and an absent key or JSON null gives null.  Of a
    repeated key the last value counts.

    Spark's reader ignores text after the first value.  So the payload is read as the
    first of two array elements; the second carries the payload's hash, and is found
    in its place only if the payload is a single whole value.
    """
    text = _col(value).cast("string")
    seal = F.xxhash64(text).cast("string")
    quoted = F.regexp_replace(text, _BARE_NUMBER, '$1"$2"')
    both = F.concat(F.lit("["), quoted, F.lit(',{"numTreno":"'), seal, F.lit('"}]'))
    read = F.from_json(F.when(F.is_valid_utf8(text), both), T.ArrayType(DECODED_SCHEMA), _STRICT)

    def whole(found: Column) -> Column:
        return F.when((F.size(found) == 2) & (F.get(found, F.lit(1)).getField("numTreno") == seal), F.get(found, F.lit(0)))

    # the lambda's argument is read once, however often it is named
    return F.get(F.transform(F.array(read), whole), F.lit(0))
