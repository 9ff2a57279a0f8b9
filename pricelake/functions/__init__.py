"""Column expressions used across the tracker (all JVM-side built-ins)."""

from pricelake.functions.html import class_text, strip_non_content
from pricelake.functions.prices import (
    avg_half_up,
    cents_to_double,
    is_plain_price,
    normalize_price,
    parse_price,
    price_cents,
    round_money,
    zero_if_null,
)
from pricelake.functions.times import capture_stamp, format_display_time, format_iso_time, has_three_parts

__all__ = [
    "avg_half_up",
    "capture_stamp",
    "cents_to_double",
    "class_text",
    "format_display_time",
    "format_iso_time",
    "has_three_parts",
    "is_plain_price",
    "normalize_price",
    "parse_price",
    "price_cents",
    "round_money",
    "strip_non_content",
    "zero_if_null",
]
