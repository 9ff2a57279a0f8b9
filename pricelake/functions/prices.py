"""Price text and money arithmetic.

Prices are handled as exact whole cents of up to 38 digits wherever a result is defined
(sums, averages, extremes); doubles appear only on output. Averages round
half up to the cent from the exact sum, so results do not depend
on the order in which partial sums meet.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type of amounts in cents and of their sums; beyond it Spark reports an overflow.
CENTS = "decimal(38,0)"
# A plain price: digits, optionally a dot and one or two decimals.
PLAIN_PRICE = r"^[0-9]+(\.[0-9]{1,2})?\z"
# A plain price whose statistics are exact: up to 28 digits before the dot, leading zeros aside.
COUNTED_PRICE = r"^0*[0-9]{1,28}(\.[0-9]{1,2})?\z"
# The three scraped spellings: '1899.90', '1899,90', '1.899.90', '1.899,90'.
SCRAPED_PRICE = r"^[0-9][0-9.]*[.,][0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_price(valor) -> Column:
    """True when the text, trimmed of spaces, is a plain price (never null)."""
    return F.coalesce(F.trim(_col(valor)).rlike(PLAIN_PRICE), F.lit(False))


def is_counted_price(valor) -> Column:
    """True for a plain price that exact sums have room for (never null)."""
    return F.coalesce(F.trim(_col(valor)).rlike(COUNTED_PRICE), F.lit(False))


def plain_cents(valor) -> Column:
    """Exact price in cents of a text known to be a counted price."""
    return (F.trim(_col(valor)).cast("decimal(38,2)") * F.lit(100)).cast(CENTS)


def price_cents(valor) -> Column:
    """Exact price in cents; null when the text is not a counted price."""
    return F.when(is_counted_price(valor), plain_cents(valor))


def parse_price(valor) -> Column:
    """Decimal value of a plain price as a double; null for any other text."""
    return F.when(is_plain_price(valor), F.trim(_col(valor)).cast("double"))


def cents_to_double(cents) -> Column:
    """Cents to the nearest double of the decimal amount."""
    return (_col(cents).cast(CENTS) * F.lit(Decimal("0.01"))).cast("double")


def avg_half_up(sum_cents, n) -> Column:
    """Average of cents rounded half up to the cent, as a double.

    (2*sum + n) divided by 2*n without its remainder equals floor(sum/n + 1/2)
    for non-negative sums; null when there is nothing to average. Sums that
    doubles hold exactly are divided as such, which is much faster.
    """
    total, many = _col(sum_cents), _col(n)
    twice, parts = total.cast(CENTS) * 2 + many, many.cast("decimal(19,0)") * 2
    short = F.when(total <= F.lit(10**15), total.cast("long")) * 2 + many
    exact = (short - short % (many * 2)) / (many * 2) / 100
    return F.when((many > 0) & (total <= F.lit(10**15)), exact).when(many > 0, cents_to_double((twice - twice % parts) / parts))


def float_average_in_doubt(sum_cents, n) -> Column:
    """True where adding n prices as doubles, one by one, might round to another cent than their exact average.

    Each addition and each price is off by at most 2**-53 of the sum, so the
    float average lies within (n + 2) * 2**-53 of the exact one. It rounds
    alike unless half a cent lies within that distance.
    """
    total, many = _col(sum_cents), _col(n)
    from_half = F.abs((total % many.cast("decimal(19,0)")).cast("double") / many - 0.5)
    return from_half <= total.cast("double") / many * (many + 2) * 2.0**-53 * 1.01 + 1e-9


def normalize_price(valor) -> Column:
    """Normalise the scraped spellings to plain text with two decimals.

    '1.899.90', '1899,90', '1.899,90' and '1899.90' all give '1899.90';
    anything else (ambiguous '1.899', spaces, signs, empty) gives null.
    """
    v = _col(valor)
    whole = F.regexp_replace(F.substr(v, F.lit(1), F.length(v) - 3), r"\.", "")
    return F.when(v.rlike(SCRAPED_PRICE), F.concat(whole, F.lit("."), F.substring(v, -2, 2)))


def round_money(x) -> Column:
    """Round a double to two decimals the way Python's round(x, 2) does.

    The decision uses the exact binary value of the double, ties to even
    (java.text.DecimalFormat semantics), and the result is the nearest
    double of the rounded decimal.
    """
    return F.call_function("format_number", _col(x), F.lit("0.00")).cast("double")


def zero_if_null(x) -> Column:
    """A missing statistic becomes 0."""
    return F.coalesce(_col(x), F.lit(0.0))


def any_price(valor) -> Column:
    """Value of a scraped spelling or of a plain price as a double; null for any other text."""
    return parse_price(F.coalesce(normalize_price(valor), _col(valor)))


def repaired_price(valor) -> Column:
    """The text of a scraped or plain price with two decimals: '1899' gives '1899.00'; null for any other text."""
    v = F.trim(_col(valor))
    decimals = F.length(v) - F.instr(v, ".")
    filled = F.when(F.instr(v, ".") == 0, F.concat(v, F.lit(".00"))).when(decimals == 1, F.concat(v, F.lit("0"))).otherwise(v)
    return F.coalesce(normalize_price(valor), F.when(is_plain_price(valor), filled))
