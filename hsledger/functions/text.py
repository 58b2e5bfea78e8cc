"""Column expressions shared by the tariff and statistics jobs.

Every helper returns a native Spark ``Column`` so that it stays inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The outline marks hierarchy depth with leading full-width hyphen-minus
# characters (U+FF0D), never with the ASCII hyphen.
DEPTH_MARK = "－"

# Full-width decimal digits and their ASCII counterparts, in order.
FULLWIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"

# Measure names carried as the second token of a composite measure label.
AMOUNT_MEASURE = "金額"
QUANTITY2_MEASURE = "数量2"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_digest(*columns: Column | str) -> Column:
    """16 bytes that tell rows apart by ``columns``: the start of a SHA-256; null differs from every text.

    Counting rows by it moves and holds far less than the columns themselves.
    That any two of a trillion different rows share it has a chance of about 1 in 10^15.
    """
    texts = [col_of(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.substring(F.sha2(F.concat(*parts), 256), 1, 32))


# Characters Python's str.isspace() treats as white space: ASCII controls and
# space, the information separators, NEL, no-break space, ogham space, the
# U+2000 spaces, line and paragraph separators, narrow no-break space, medium
# mathematical space and the ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def ustrip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (U+3000 and no-break space included); no regex."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def is_ascii_digits(c: Column | str) -> Column:
    """True for a non-empty text made only of ASCII digits; null for null."""
    c = col_of(c)
    return (F.length(c) > 0) & (F.translate(c, ASCII_DIGITS, "") == "")


def depth(c: Column | str) -> Column:
    """Number of leading full-width dashes; null for a null text."""
    return F.length(F.regexp_extract(col_of(c), f"^{DEPTH_MARK}*", 0))


def compose_code(code6: Column | str, code3: Column | str) -> Column:
    """Heading code followed by the statistical suffix with every '.' removed; null if either is null."""
    return F.translate(F.concat(col_of(code6), col_of(code3)), ".", "")


def code_prefix(c: Column | str, n: int) -> Column:
    """First ``n`` characters; a shorter code is returned whole."""
    return F.substring(col_of(c), 1, n)


def token(c: Column | str, index: int) -> Column:
    """0-based token of a '_'-separated label, null when the label has fewer tokens.

    The first two tokens, which the labels use, are cut with plain string
    functions rather than a regular-expression split.
    """
    c = col_of(c)
    if index == 0:
        return F.substring_index(c, "_", 1)
    if index == 1:
        rest = F.substring_index(F.substring_index(c, "_", 2), "_", -1)
        return F.when(F.instr(c, "_") > 0, rest)
    return F.get(F.split(c, "_"), index)


def chapter_of_url(url: Column | str) -> Column:
    """The two characters before '.htm' in a page URL; null when the URL has no '.htm'."""
    extracted = F.regexp_extract(col_of(url), r"(.{2})\.htm", 1)
    return F.when(extracted != "", extracted)


def chapter_key(chapter_no: Column | str) -> Column:
    """'第3類' and '第３類' give '03', '第72類' gives '72'; any other text passes through unchanged."""
    c = col_of(chapter_no)
    pattern = rf"^第([0-9{FULLWIDTH_DIGITS}]+)類\z"
    digits = F.translate(F.regexp_extract(c, pattern, 1), FULLWIDTH_DIGITS, ASCII_DIGITS)
    number = F.regexp_replace(digits, "^0+(?=[0-9])", "")
    padded = F.when(F.length(number) < 2, F.lpad(number, 2, "0")).otherwise(number)
    return F.when(c.rlike(pattern), padded).otherwise(c)


def value_number(value: Column | str) -> Column:
    """Numeric reading of a landed value text.

    Surrounding white space is removed and thousands separators deleted; the
    result counts only if it is then a non-empty run of ASCII digits.
    """
    cleaned = F.translate(ustrip(value), ",", "")
    return F.when(is_ascii_digits(cleaned), cleaned.try_cast("bigint"))


def is_whole_number(text: Column | str) -> Column:
    """True when the text, trimmed, is an optionally signed run of ASCII digits."""
    t = ustrip(text)
    unsigned = F.when(t.startswith("+") | t.startswith("-"), F.substring(t, 2, 1 << 30)).otherwise(t)
    return F.coalesce(is_ascii_digits(unsigned), F.lit(False))


def whole_number(text: Column | str) -> Column:
    return F.when(is_whole_number(text), ustrip(text).try_cast("int"))


def is_leaf(unit2: Column | str) -> Column:
    """An outline row is a leaf unless its second unit is exactly ''; a null unit counts as a leaf."""
    return ~col_of(unit2).eqNullSafe("")
