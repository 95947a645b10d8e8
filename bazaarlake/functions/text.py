"""Text rules.

Two families of text rules apply to listings:

* analysis rules (``normalize_text``): NULL becomes a default, the value is
  lower-cased and every Unicode white-space character is stripped from both
  ends, the way a Python ``str.strip()`` does;
* warehouse rules (``default_blank``): only the ASCII space is trimmed, and a
  NULL or empty value becomes a default member name.  Warehouse members are
  compared on ``fold_key``: lower case, accents removed, trailing spaces cut.

All rules are built from JVM built-ins, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() accepts: tab..carriage return, the
# information separators U+001C..U+001F, space, next line, no-break space,
# Ogham space, the U+2000..U+200A spaces, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
UNICODE_SPACE_CLASS = (
    r"[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
UNICODE_EDGE_SPACE = f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"


def _accent_table() -> tuple[str, str]:
    """Pairs (accented letter, base letter) for the Latin blocks.

    The table is derived by rule: every letter of Latin-1 Supplement,
    Latin Extended-A/B and Latin Extended Additional whose canonical
    decomposition starts with an ASCII letter maps to that letter.  Letters
    with a stroke have no decomposition, so d and D with stroke are added.
    """
    src, dst = [], []
    blocks = [(0x00C0, 0x024F), (0x1E00, 0x1EFF)]
    for lo, hi in blocks:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            base = unicodedata.normalize("NFD", ch)[0]
            if base != ch and base.isascii() and base.isalpha():
                src.append(ch)
                dst.append(base)
    for ch, base in (("đ", "d"), ("Đ", "D")):
        src.append(ch)
        dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED_LETTERS, BASE_LETTERS = _accent_table()


def strip_unicode_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (like ``str.strip``)."""
    return F.regexp_replace(c, UNICODE_EDGE_SPACE, "")


def normalize_text(c: Column, default: str = "Unknown") -> Column:
    """Analysis rule: NULL to ``default``, then lower-case, then strip."""
    return strip_unicode_space(F.lower(F.coalesce(c, F.lit(default))))


def default_blank(c: Column, default: str) -> Column:
    """Warehouse rule: trim ASCII spaces; NULL or empty becomes ``default``."""
    trimmed = F.trim(c)
    return F.when(trimmed.isNull() | (trimmed == ""), F.lit(default)).otherwise(trimmed)


def fold_key(c: Column) -> Column:
    """Member matching key: lower case, accents removed, trailing spaces cut.

    Two names are the same warehouse member exactly when their keys are
    equal.  The key is a plain string, so joins on it hash-partition and
    broadcast like any other equi-join.
    """
    return F.rtrim(F.translate(F.lower(c), ACCENTED_LETTERS, BASE_LETTERS))


def product_name(c: Column, max_len: int = 500) -> Column:
    """Product dimension name: trimmed, defaulted, cut to ``max_len`` characters."""
    return F.substring(default_blank(c, "Unnamed Product"), 1, max_len)
