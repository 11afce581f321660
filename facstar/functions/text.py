"""Text helpers shared by the cleaning rules and the reports.

"White space" throughout means the Unicode White_Space property. Spark's plain `trim` strips
only the ASCII space, so these helpers spell the character set out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab .. carriage return, space, next line, no-break space,
# ogham space mark, en quad .. hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a regular-expression character class (Java and RE2 syntax).
WHITE_SPACE_CLASS = (
    r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE_CHARS))


def collapse_ws(c: Column | str) -> Column:
    """Turn every inner run of white space into one space."""
    return F.regexp_replace(col_of(c), WHITE_SPACE_CLASS + "+", " ")


def _case_fold(c: Column) -> Column:
    return F.replace(F.lower(c), F.lit("ß"), F.lit("ss"))


def fold(c: Column | str) -> Column:
    """Matching key for names typed by people: trimmed and case-folded, so that `ß` equals `SS`."""
    return _case_fold(strip_ws(c))


def fold_collapsed(c: Column | str) -> Column:
    """Like `fold`, and inner white-space runs count as one space."""
    return _case_fold(collapse_ws(strip_ws(c)))


def null_if_empty(c: Column | str) -> Column:
    return F.nullif(col_of(c), F.lit(""))


def null_if_empty_list(c: Column | str) -> Column:
    """The site writes an empty list as the text `[]`; treat that cell as missing."""
    return F.nullif(col_of(c), F.lit("[]"))


def is_blank(c: Column | str) -> Column:
    """True for '' or a cell of only white space; null for a null cell."""
    return strip_ws(c) == F.lit("")
