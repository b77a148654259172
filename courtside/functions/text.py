"""Name folding for accent-insensitive matching, evaluated inside the JVM.

Folding is canonical decomposition (NFD) with combining marks removed; case
and spaces are kept. Spark has no normalisation function, so the fold is
written as built-in expressions: a ``translate`` table maps every precomposed
character whose decomposition is one base character plus marks to that base
character, and a regular expression drops combining marks that arrive
already decomposed. The table is derived by that rule from the whole Unicode
database at its first use, not written out by hand.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _fold_char(ch: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))


@functools.cache
def _translate_table() -> tuple[str, str]:
    src, dst = [], []
    for cp in range(0x00C0, sys.maxunicode + 1):
        ch = chr(cp)
        if not unicodedata.decomposition(ch):
            continue
        folded = _fold_char(ch)
        if folded != ch and len(folded) == 1:
            src.append(ch)
            dst.append(folded)
    return "".join(src), "".join(dst)


def fold_accents(c: Column) -> Column:
    """``c`` with accents removed (canonical decomposition minus combining marks)."""
    return F.regexp_replace(F.translate(c, *_translate_table()), r"\p{M}+", "")


def fold_text(s: str | None) -> str | None:
    """The same fold for a Python string (used to check the column expression)."""
    if s is None:
        return None
    return "".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.combining(ch))
