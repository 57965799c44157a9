"""Text normalisation as native Column expressions.

Everything here compiles to JVM expressions (translate, regexp_replace,
lower/upper, trim), so it stays inside whole-stage codegen. Accent removal
uses a translate table derived once from ``unicodedata`` instead of a Python
UDF.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code point ranges whose precomposed letters are folded to their base letter:
# Latin-1 Supplement, Latin Extended-A/B and Latin Extended Additional.
_FOLD_RANGES = ((0x00C0, 0x024F), (0x1E00, 0x1EFF))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@functools.lru_cache(maxsize=None)
def _fold_table(form: str, ascii_only: bool) -> tuple[str, str]:
    """Build a (from, to) pair for ``translate``.

    A character maps to its decomposition under ``form`` with combining marks
    removed, when that leaves exactly one character. With ``ascii_only`` the
    remainder must also be ASCII, and characters that leave nothing are
    mapped to nothing (dropped), which mirrors "decompose, then drop
    non-ASCII".
    """
    src, dst, dropped = [], [], []
    for lo, hi in _FOLD_RANGES + ((0x00A0, 0x00BF),):
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            decomposed = unicodedata.normalize(form, ch)
            base = "".join(x for x in decomposed if not unicodedata.combining(x))
            if ascii_only:
                base = "".join(x for x in base if ord(x) < 128)
                if base == "":
                    dropped.append(ch)
                    continue
            if base != ch and len(base) == 1:
                src.append(ch)
                dst.append(base)
    # translate() deletes source characters that have no counterpart, so the
    # dropped ones go last.
    return "".join(src) + "".join(dropped), "".join(dst)


def strip_accents(c: Column | str) -> Column:
    """Remove accents (canonical decomposition, combining marks dropped)."""
    src, dst = _fold_table("NFD", False)
    return F.regexp_replace(F.translate(_col(c), src, dst), r"\p{M}+", "")


def slugify(c: Column | str) -> Column:
    """Snake-case a label: lowercase, accents removed, every run outside
    ``a-z0-9`` becomes ``_`` and outer ``_`` are stripped.

    ``'Ação / Área'`` gives ``'acao_area'``, ``'Risk Score (%)'`` gives
    ``'risk_score'`` and ``'Nº'`` gives ``'n'``. NULL stays NULL.
    """
    s = strip_accents(F.lower(_col(c)))
    s = F.regexp_replace(s, "[^a-z0-9]+", "_")
    return F.regexp_replace(s, "^_+|_+$", "")


def ascii_header_key(c: Column | str) -> Column:
    """Header matching key: compatibility decomposition, non-ASCII dropped,
    uppercased and trimmed; inner spaces are kept (``'Due Date'`` stays
    ``'DUE DATE'``)."""
    src, dst = _fold_table("NFKD", True)
    s = F.translate(_col(c), src, dst)
    s = F.regexp_replace(s, r"[^\x00-\x7F]", "")
    return F.regexp_replace(F.upper(s), r"^\s+|\s+$", "")


def collapse_whitespace(c: Column | str) -> Column:
    """Collapse whitespace runs (space, tab, CR, LF, FF, VT) to one space and
    trim; a no-break space is not whitespace here."""
    return F.trim(F.regexp_replace(_col(c), r"\s+", " "))


def clean_key(c: Column | str) -> Column:
    """Canonical record key: delete CR, LF, tab and no-break space, trim,
    uppercase, then delete ``.`` and ``,``."""
    s = F.regexp_replace(_col(c), "[\r\n\t\u00a0]", "")
    return F.translate(F.upper(F.trim(s)), ".,", "")


def strip_key_punctuation(c: Column | str) -> Column:
    """Delete ``.`` and ``,`` from an id."""
    return F.translate(_col(c), ".,", "")


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces; an empty result becomes NULL."""
    t = F.trim(_col(c))
    return F.when(t != "", t)
