"""Text normalisation as column expressions (all JVM-side, no Python UDF).

The exports are typed by hand: values carry outer spaces and tabs, mixed case, missing
accents and UTF-8 text that was read as Latin-1. These helpers turn such values into one
canonical spelling so that variants count together.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Unicode treats as white space (the set Python's str.strip removes).
WHITESPACE = "".join(chr(c) for c in range(0x10000) if chr(c).isspace())


def _accent_table() -> tuple[str, str]:
    """Precomposed letters and the single base letter left after canonical decomposition
    with combining marks dropped (Ç -> C, Ÿ -> Y).  Letters without a decomposition (Ø)
    are not listed and stay as they are."""
    src, dst = [], []
    for code in range(0xC0, 0x10000):
        ch = chr(code)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()

# Service-group families merged into one category; the first stem the text contains wins.
CATEGORY_RULES: tuple[tuple[str, str], ...] = (
    ("ARBORIZA", "ARBORIZACAO"),
    ("PAVIMENTA", "PAVIMENTACAO"),
    ("ILUMINA", "ILUMINACAO PUBLICA"),
)

# Status spellings merged into one status; the first stem the text contains wins.
STATUS_RULES: tuple[tuple[str, str], ...] = (
    ("EXECU", "EXECUCAO"),
    ("FISCALIZA", "FISCALIZACAO"),
    ("PREPARA", "PREPARACAO"),
    ("PENDEN", "PENDENTE"),
)

# Statuses that mean the ticket is still waiting in the queue (the "bottleneck" target).
BACKLOG_STATUSES: tuple[str, ...] = ("PENDENTE", "PREPARACAO", "CADASTRADA")

# The status of a resolved ticket.
RESOLVED_STATUS = "ATENDIDA"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces, U+0085...)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_text(c: Column | str, upper: bool = True) -> Column:
    """Strip Unicode white space and upper-case; null stays null."""
    stripped = strip_ws(c)
    return F.upper(stripped) if upper else stripped


def strip_accents(c: Column | str) -> Column:
    """Decompose letters and drop combining marks: 'LÂMPADA' -> 'LAMPADA'.

    Expects upper-cased text; stray combining marks already in the text are removed too.
    """
    translated = F.translate(_col(c), ACCENTED, UNACCENTED)
    return F.regexp_replace(translated, r"\p{Mn}+", "")


def normalise_name(c: Column | str) -> Column:
    """Strip, upper-case and remove accents (service and street names)."""
    return strip_accents(clean_text(c))


def consolidate(c: Column | str, rules: Sequence[tuple[str, str]]) -> Column:
    """Replace the whole value by the label of the first stem it contains, else keep it."""
    col = _col(c)
    expr = None
    for stem, label in rules:
        expr = F.when(col.contains(stem), F.lit(label)) if expr is None else expr.when(col.contains(stem), F.lit(label))
    return expr.otherwise(col) if expr is not None else col


def clean_category(c: Column | str) -> Column:
    """Cleaned service group: strip, upper, merge the families into one category."""
    return consolidate(clean_text(c), CATEGORY_RULES)


def clean_status(c: Column | str) -> Column:
    """Cleaned status: strip, upper, merge the spellings of one state."""
    return consolidate(clean_text(c), STATUS_RULES)


def is_backlog(status: Column | str, statuses: Iterable[str] = BACKLOG_STATUSES) -> Column:
    """True when a cleaned status is one of the waiting states; false for others and for null."""
    return F.coalesce(_col(status).isin(list(statuses)), F.lit(False))


def repair_mojibake(c: Column | str) -> Column:
    """Re-read text whose UTF-8 bytes were decoded as Latin-1 ('CALÃ\\x87ADAS' -> 'CALÇADAS').

    Only text that holds 'Ã' plus a character, has nothing above U+00FF and whose Latin-1
    bytes are valid UTF-8 is re-read (then upper-cased); anything else, null included, is
    returned unchanged.  The guards run first, so encoding never raises.
    """
    col = _col(c)
    latin1_only = col.rlike("^[\\x{00}-\\x{FF}]*$")
    suspicious = col.rlike("(?s)Ã.")
    encoded = F.encode(col, "ISO-8859-1")
    valid_utf8 = F.call_function("is_valid_utf8", encoded.cast("string"))
    return F.when(suspicious & latin1_only, F.when(valid_utf8, F.upper(F.decode(encoded, "UTF-8"))).otherwise(col)).otherwise(col)


def abbreviate(c: Column | str) -> Column:
    """Short axis label: one word -> its first 3 characters; more -> initials of the first two
    joined by '.'; '-' counts as a space; no word -> ''."""
    spaced = F.regexp_replace(_col(c), "-", " ")
    words = F.filter(F.split(spaced, f"[{_regex_class(WHITESPACE)}]+"), lambda w: F.length(w) > 0)
    one = F.substring(F.element_at(words, 1), 1, 3)
    two = F.concat(F.substring(F.element_at(words, 1), 1, 1), F.lit("."), F.substring(F.element_at(words, 2), 1, 1))
    return (
        F.when(_col(c).isNull(), F.lit(None).cast("string"))
        .when(F.size(words) == 0, F.lit(""))
        .when(F.size(words) == 1, one)
        .otherwise(two)
    )


def slug(c: Column | str) -> Column:
    """File-name slug of a model name: lower case, spaces to '_', accents removed."""
    lowered = F.lower(strip_accents(F.upper(_col(c))))
    return F.regexp_replace(lowered, f"[{_regex_class(WHITESPACE)}]+", "_")


def thousands(n: Column | str) -> Column:
    """Whole number written with '.' between groups of three digits (1234567 -> '1.234.567')."""
    return F.translate(F.format_number(_col(n), 0), ",", ".")


def _regex_class(chars: str) -> str:
    """Characters escaped for use inside a Java regex character class."""
    return "".join(f"\\x{{{ord(ch):X}}}" for ch in chars)
