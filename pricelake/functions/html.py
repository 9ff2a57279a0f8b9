"""Text of page elements selected by CSS class, with regular expressions.

No HTML parser runs per row: comments, scripts and styles are removed
with one regular expression, and the first start tag whose class
attribute carries every requested token (as whole, space-separated
tokens, single- or double-quoted, in any order) is found with one
lookahead per token. The element text is what follows that tag up to the
next '<'. Everything stays inside Spark's JVM-side regex functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comments, scripts and styles; an unclosed one runs to the end of the page.
_NON_CONTENT = (
    r"(?is)<!--.*?(?:-->|$)"
    r"|<script\b[^>]*>.*?(?:</script\s*>|$)"
    r"|<style\b[^>]*>.*?(?:</style\s*>|$)"
)


# A start tag up to its first class attribute. Of several class attributes the first counts, as in browsers.
# All repeated groups are possessive: they take no stack, however long a tag.
_TO_CLASS = r"<[A-Za-z](?:[^\s>\"']++|\"[^\"]*+\"|'[^']*+'|\s(?!(?i:class)\s*=))*+\s(?i:class)\s*=\s*(?:"
_TO_TEXT = r")(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>([^<]*)"
# Any start tag with classes (group 1, or 2 in single quotes) and the text after it (group 3).
CLASSED_TAG = _TO_CLASS + r"\"([^\"]*+)\"|'([^']*+)'" + _TO_TEXT


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_non_content(html) -> Column:
    """HTML with comments, script and style elements removed."""
    return F.regexp_replace(_col(html), _NON_CONTENT, "")


def _quote(token: str) -> str:
    return r"\Q" + token.replace(r"\E", r"\E\\E\Q") + r"\E"


def class_pattern(tokens) -> str:
    """Java regex matching the first start tag carrying every class token.

    Group 1 (double quotes) or the single-quoted branch selects the class
    attribute; the last group captures the element text up to the next '<'.
    """
    if isinstance(tokens, str):
        tokens = tokens.split()
    tokens = [t for t in tokens if t]
    if not tokens:
        raise ValueError("at least one class token is needed")

    def value(q: str) -> str:
        looks = "".join(
            rf"(?=(?:[^{q}]*\s)?{_quote(t)}(?:\s|{q}))" for t in tokens
        )
        return rf"{q}{looks}[^{q}]*{q}"

    return _TO_CLASS + value('"') + "|" + value("'") + _TO_TEXT


def class_text(html, tokens, cleaned: bool = False) -> Column:
    """Text right after the first start tag carrying all class tokens.

    Null when no element qualifies or html is null; the text is not trimmed.
    Pass ``cleaned=True`` when comments, scripts and styles are already gone.
    """
    h = _col(html) if cleaned else strip_non_content(html)
    pat = class_pattern(tokens)
    return F.when(h.rlike(pat), F.regexp_extract(h, pat, 1))
