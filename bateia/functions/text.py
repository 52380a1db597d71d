"""Text normalization, row hashing and identifier quoting."""

import unicodedata
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each accented lowercase Latin letter to its unaccented base letter.
_UNACCENTED_LETTERS = {
    letter: plain
    for letter in map(chr, chain(range(0x00C0, 0x0250), range(0x1E00, 0x1F00)))
    if letter.islower() and (plain := unicodedata.normalize("NFD", letter)[0]) != letter
}


def fold(text: Column | str) -> Column:
    """Lowercase and trim `text`, and strip both composed and decomposed accents."""
    normalized = F.translate(
        F.lower(text),
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )
    return F.trim(F.regexp_replace(normalized, r"\p{M}", ""))


def has_text(text: Column | str) -> Column:
    """Check whether `text` is non-empty after trimming spaces. Returns null for null input."""
    return F.trim(text) != ""


def fingerprint(*columns: str) -> Column:
    """Compute a SHA-256 digest of `columns` for null-safe row comparison."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def quoted(name: str) -> str:
    """Quote a column name so that any characters in it are safe in SQL and `F.col`."""
    return "`" + name.replace("`", "``") + "`"
