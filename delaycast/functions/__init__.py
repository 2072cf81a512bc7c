"""Column expressions for the feed's text fields, times and JSON payloads."""

from delaycast.functions.messages import decode_message, encode_message, is_json_object, payload_text
from delaycast.functions.numbers import lenient_double, lenient_int, strict_int, trim_space
from delaycast.functions.text import empty_if_null, normalise_station, utf16_order_key
from delaycast.functions.times import (
    format_epoch_iso,
    local_date,
    local_epoch_seconds,
    local_text_to_utc_iso,
    parse_iso_utc,
    parse_iso_utc_hour,
)

__all__ = [
    "decode_message",
    "empty_if_null",
    "encode_message",
    "format_epoch_iso",
    "is_json_object",
    "lenient_double",
    "lenient_int",
    "local_text_to_utc_iso",
    "local_date",
    "local_epoch_seconds",
    "normalise_station",
    "parse_iso_utc",
    "parse_iso_utc_hour",
    "payload_text",
    "strict_int",
    "trim_space",
    "utf16_order_key",
]
