"""Scalar column expressions.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; nothing calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value made only of Unicode White_Space characters (at least one).
UNICODE_BLANK = r"(?U)^\s+$"

# An integer as typed into a form: optional spaces, an optional sign, digits.
STEP_NUMBER = r"^ *[+-]?[0-9]+ *\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def answer_key(name: str | Column = "name", prop: str | Column = "property") -> Column:
    """Composite answer key ``name + '_' + property``; null if either is null."""
    return F.concat(col_(name), F.lit("_"), col_(prop))


def epoch_to_timestamp(c: str | Column) -> Column:
    """Epoch seconds as a timestamp, independent of the session time zone."""
    return F.timestamp_seconds(col_(c))


def utc_day(epoch: str | Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(col_(epoch) / F.lit(86400)).cast("int"))


def timestamp_to_epoch(c: str | Column) -> Column:
    """Whole epoch seconds of a timestamp (microseconds dropped)."""
    return F.unix_seconds(col_(c))


def id_block(c: str | Column) -> Column:
    """Number of the block of 64 neighbouring ids that an id belongs to."""
    return F.shiftright(col_(c), 6)


def ids_in_block(c: str | Column) -> Column:
    """Aggregate: the distinct ids of one ``id_block`` as the bits of a long, which ``bit_count`` counts. Nulls set none."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), col_(c).bitwiseAND(F.lit(63)).cast("int")))


def is_blank(c: str | Column) -> Column:
    """Null, empty, or only Unicode white space."""
    c = col_(c)
    return c.isNull() | (c == "") | c.rlike(UNICODE_BLANK)


def blank_to_zero(c: str | Column) -> Column:
    """A white-space-only value becomes ``'0'``; anything else is kept."""
    c = col_(c)
    visible = c.between("!", "\x7f")  # starts with a visible ASCII character, which is quicker to see
    return F.when(~visible & c.rlike(UNICODE_BLANK), F.lit("0")).otherwise(c)


def empty_to_null(c: str | Column) -> Column:
    return F.nullif(col_(c), F.lit(""))


def parse_step_number(c: str | Column) -> Column:
    """Parse a position typed as text; null unless it is a plain integer.

    ``' 3 '`` gives 3, while ``'3.0'``, ``'two'`` and values out of the int
    range give null.
    """
    c = col_(c)
    return F.when(c.rlike(STEP_NUMBER), _try_int(F.trim(c))).otherwise(F.lit(None).cast("int"))


def _try_int(c: Column) -> Column:
    return c.try_cast("int")


def slot_number(element: str | Column) -> Column:
    """Leading decimal digits of an answer key as an int (null if none)."""
    return _try_int(F.regexp_extract(col_(element), r"^([0-9]+)", 1))


def one_line(c: str | Column) -> Column:
    """Replace each CR, LF or CRLF by one space."""
    c = col_(c)
    for line_end in ("\r\n", "\r", "\n"):
        c = F.replace(c, F.lit(line_end), F.lit(" "))
    return c


def xml_text(c: str | Column) -> Column:
    """Escape text for XML content or attributes.

    Characters XML 1.0 forbids (most C0 controls, U+FFFE, U+FFFF) become
    U+FFFD so the document always parses.
    """
    c = F.regexp_replace(col_(c), "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\uFFFE\\uFFFF]", "�")
    c = F.replace(c, F.lit("&"), F.lit("&amp;"))
    c = F.replace(c, F.lit("<"), F.lit("&lt;"))
    c = F.replace(c, F.lit(">"), F.lit("&gt;"))
    c = F.replace(c, F.lit('"'), F.lit("&quot;"))
    return F.replace(c, F.lit("'"), F.lit("&apos;"))


def base64_ascii(binary: str | Column) -> Column:
    """Standard base64 text of binary data, padded, without line breaks."""
    text = F.base64(col_(binary))
    broken = F.substring(text, 77, 2) == "\r\n"  # Spark breaks all lines of a text at this length, or none
    return F.when(broken, F.replace(text, F.lit("\r\n"), F.lit(""))).otherwise(text)


def words(c: str | Column) -> Column:
    """Runs of letters, marks and decimal digits, in lower case."""
    return F.transform(F.regexp_extract_all(col_(c), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)), F.lower)


def trim_unicode(c: str | Column) -> Column:
    """Trim Unicode white space at both ends."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def squeeze_unicode(c: str | Column) -> Column:
    """Trim Unicode white space and make every inner run one space."""
    return F.regexp_replace(trim_unicode(c), r"(?U)\s+", " ")
