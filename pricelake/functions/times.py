"""Observation date and time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def capture_stamp(ts) -> tuple[Column, Column]:
    """(data, hora) of one capture timestamp: 'yyyy-MM-dd' and 'HH:mm:ss'.

    Both come from the same value, so they never straddle midnight;
    fractions of a second are dropped, not rounded. They are taken from the
    timestamp's text, so a time without zone stays as it is in any session.
    """
    t = _col(ts).cast("string")
    return F.substring(t, 1, 10), F.substring(t, 12, 8)


def has_three_parts(text, sep: str) -> Column:
    """True when text splits on the literal separator into exactly three parts."""
    return F.coalesce(F.size(F.split(_col(text), "\\" + sep if sep in ".|" else sep, -1)) == 3, F.lit(False))


def valid_time(data, hora) -> Column:
    """Date splits on '-' and time on ':' into three parts each."""
    return has_three_parts(data, "-") & has_three_parts(hora, ":")


def format_display_time(data, hora) -> Column:
    """'HH:MM:SS - DD/MM/YYYY' from date and time text, parts as written.

    No calendar check ('2024-13-45' gives '45/13/2024'); null unless both
    texts have exactly three parts.
    """
    d = _col(data)
    return F.when(
        valid_time(data, hora),
        F.concat(
            _col(hora), F.lit(" - "),
            F.split_part(d, F.lit("-"), F.lit(3)), F.lit("/"),
            F.split_part(d, F.lit("-"), F.lit(2)), F.lit("/"),
            F.split_part(d, F.lit("-"), F.lit(1)),
        ),
    )


def format_iso_time(data, hora) -> Column:
    """'YYYY-MM-DD HH:MM:SS' from date and time text, parts as written."""
    return F.when(valid_time(data, hora), F.concat(_col(data), F.lit(" "), _col(hora)))


def moment(data, hora) -> Column:
    """The time without zone that a real date 'YYYY-MM-DD' and a real time 'HH:MM:SS' name; null for any other text."""
    d, h = _col(data), _col(hora)
    shaped = d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & h.rlike(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(shaped, F.concat(d, F.lit(" "), h)).try_cast("timestamp_ntz")
