"""String expressions shared by the cleaning and matching jobs.

Everything here returns a ``Column`` built from Spark's native functions, so
the work stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python counts as white space (str.isspace), for trimming and splitting.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_SPACE_RUN = "[" + "".join(f"\\x{{{ord(ch):04x}}}" for ch in WHITESPACE) + "]+"

# UTF-8 text that was decoded as Latin-1 shows these two-character forms; each
# is repaired to the plain letter before accents are folded. The third form ends
# in an invisible soft hyphen (U+00AD).
MISDECODED_LETTERS = [
    ("Ã¡", "a"),  # á
    ("Ã©", "e"),  # é
    ("Ã­", "i"),  # í
    ("Ã³", "o"),  # ó
    ("Ãº", "u"),  # ú
    ("Ã±", "n"),  # ñ
    ("Ã§", "c"),  # ç
    ("Ã¼", "u"),  # ü
    ("Ã¶", "o"),  # ö
    ("Ã¤", "a"),  # ä
]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove white space (Unicode-aware, tabs and line breaks included) from both ends."""
    return F.trim(col_of(c), F.lit(WHITESPACE))


def strip_field(name: str) -> Column:
    """``strip`` for a column read on every line.

    Trimming looks at every character, several times as long as reading the text, so texts that
    begin and end with a printable ASCII character are returned at once.
    """
    c = F.col(name)
    plain = F.ascii(c).between(0x21, 0x7E) & F.ascii(F.substring(c, -1, 1)).between(0x21, 0x7E)
    return F.when(plain, c).otherwise(strip(c))


def iso_date(name: str) -> Column:
    """Date of a ``yyyy-MM-dd`` column, else NULL; four-digit years are read without the slower formatter.

    The cast refuses anything but digits between the hyphens, so only their places and both ends are checked.
    """
    c = F.col(name)
    hyphens = (F.substring(c, 5, 1) == "-") & (F.substring(c, 8, 1) == "-")
    ends = F.ascii(c).between(ord("1"), ord("9")) & F.ascii(F.substring(c, 10, 1)).between(ord("0"), ord("9"))
    return F.when((F.length(c) == 10) & hyphens & ends, c.try_cast("date")).otherwise(F.try_to_date(c, "yyyy-MM-dd"))


def collapse_spaces(c: str | Column) -> Column:
    """Strip, then turn every inner run of white space into one space."""
    return F.regexp_replace(strip(c), _SPACE_RUN, " ")


def title_case(c: str | Column) -> Column:
    """Title case where a word starts after any non-letter.

    ``ANNE-MARIE O'NEIL`` becomes ``Anne-Marie O'Neil``; Spark's ``initcap``
    only starts words after spaces, so the text is cut into runs of letters and
    non-letters, each run is capitalised and the runs are joined again. Plain
    words between spaces need no cutting.
    """
    text = col_of(c)
    runs = F.regexp_extract_all(text, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.when(text.rlike(r"^[A-Za-z ]*$"), F.initcap(text)).otherwise(F.array_join(F.transform(runs, lambda r: F.initcap(r)), ""))


def _is_ascii(c: Column) -> Column:
    return F.octet_length(c) == F.char_length(c)


def titled_key(c: str | Column) -> Column:
    """Key of a text that ``title_case`` returned: upper case if it is all ASCII, else the text itself."""
    text = col_of(c)
    return F.when(_is_ascii(text), F.upper(text)).otherwise(text)


def title_key(c: str | Column) -> Column:
    """``titled_key`` of the text in title case, to look up many texts among few in title case.

    ASCII texts get it by upper-casing alone, because cutting every text into words takes several
    times as long as reading it.
    """
    text = col_of(c)
    return F.when(_is_ascii(text), F.upper(text)).otherwise(titled_key(title_case(text)))


@lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str]:
    """Characters whose canonical decomposition holds exactly one ASCII letter.

    Derived from the Unicode database rather than listed: each accented letter
    maps to its base letter, which is what NFD followed by dropping non-ASCII
    characters gives.
    """
    src, dst = [], []
    for cp in range(0x80, 0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        base = unicodedata.normalize("NFD", ch).encode("ascii", "ignore").decode("ascii")
        if len(base) == 1:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def fold_ascii(c: str | Column) -> Column:
    """Fold accented letters to their base letter and drop any other non-ASCII character."""
    src, dst = _fold_table()
    return F.regexp_replace(F.translate(col_of(c), src, dst), r"[^\x00-\x7F]", "")


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Letters that decompose into one letter and accents, and those letters."""
    src, dst = [], []
    for ch in map(chr, (*range(0x80, 0xD800), *range(0xE000, 0x10000))):
        parts = unicodedata.normalize("NFD", ch)
        base = "".join(p for p in parts if not unicodedata.combining(p))
        if len(base) == 1 < len(parts):
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def remove_accents(c: str | Column) -> Column:
    """Remove accents, written with the letter or after it; letters without accents stay."""
    return F.regexp_replace(F.translate(col_of(c), *_accent_table()), r"\p{Mn}", "")


def repair_misdecoded(c: str | Column) -> Column:
    out = col_of(c)
    for bad, good in MISDECODED_LETTERS:
        out = F.replace(out, F.lit(bad), F.lit(good))
    return out


def clean_place_name(c: str | Column) -> Column:
    """Gazetteer place name key: repaired, symbol-free, ASCII, trimmed, upper case.

    NULL gives ``UNKNOWN``. Letters without a decomposition (ø, ß) vanish.
    """
    s = repair_misdecoded(c)
    s = F.regexp_replace(s, r"(?U)[^\w\s\-.]", "")
    s = strip(fold_ascii(s))
    return F.coalesce(F.upper(s), F.lit("UNKNOWN"))


# A plain decimal number with optional sign, fraction and exponent.
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def lenient_double(c: str | Column) -> Column:
    """Text to double; anything that is not a plain decimal number becomes NULL."""
    s = strip(c)
    return F.when(s.rlike(DECIMAL_NUMBER), s.try_cast("double"))


def map_lookup(c: str | Column, mapping: dict[str, str], keep_unmapped: bool = True) -> Column:
    """Exact, case-sensitive lookup in a literal map; unmapped values pass through."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    hit = F.try_element_at(m, col_of(c))
    return F.coalesce(hit, col_of(c)) if keep_unmapped else hit
