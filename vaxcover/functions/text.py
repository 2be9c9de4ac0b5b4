"""Text helpers as Spark columns.

Everything here runs inside the JVM except three small vectorised helpers that
need Python's Unicode and HTML tables (NFKD folding, ASCII transliteration and
HTML5 character references); those are Pandas UDFs that work on whole Arrow
batches and decode each distinct value of a batch once.
"""

from __future__ import annotations

import html
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from vaxcover.runtime import ship_with_tasks

ship_with_tasks(__name__)

# Unicode white space (the White_Space property): tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\u000b\f\r \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value tokens found in the raw dose files, compared case-insensitively.
MISSING_TOKENS = ("na", "n/a", "null", "ignorado", "-")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Trim Unicode white space (no-break spaces included) from both ends."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def is_missing_token(trimmed: Column) -> Column:
    return F.lower(trimmed).isin(*MISSING_TOKENS)


def null_if_missing(c: Column | str) -> Column:
    """Trimmed text, or null when blank or a missing-value token."""
    t = trim_ws(c)
    return F.when((t == "") | is_missing_token(t), F.lit(None).cast("string")).otherwise(t)


def _map_unique(s: pd.Series, fn) -> pd.Series:
    """Apply ``fn`` once per distinct non-null value of a batch."""
    uniques = s.dropna().unique()
    table = {v: fn(v) for v in uniques}
    return s.map(table, na_action="ignore").astype(object).where(s.notna(), None)


def _fold_one(text: str) -> str:
    decomposed = unicodedata.normalize("NFKD", text)
    kept = "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))
    return " ".join(kept.lower().split())


def _ascii_one(text: str) -> str:
    return unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")


def _unescape_one(text: str) -> str:
    return html.unescape(text)


@pandas_udf(StringType())
def fold_text(s: pd.Series) -> pd.Series:
    """NFKD, drop combining marks, lower-case, collapse white-space runs, trim."""
    return _map_unique(s, _fold_one)


@pandas_udf(StringType())
def ascii_transliterate(s: pd.Series) -> pd.Series:
    """NFKD, then delete every non-ASCII character."""
    return _map_unique(s, _ascii_one)


@pandas_udf(StringType())
def html_unescape(s: pd.Series) -> pd.Series:
    """Decode HTML5 named and numeric character references."""
    return _map_unique(s, _unescape_one)


def slugify(name: Column | str) -> Column:
    """ASCII, lower-case, underscore-separated name; a null name gives 'sem_nome'."""
    ascii_name = ascii_transliterate(col_of(name))
    underscored = F.regexp_replace(ascii_name, "[^A-Za-z0-9]+", "_")
    slug = F.lower(F.regexp_replace(underscored, "^_+|_+$", ""))
    return F.when(col_of(name).isNull(), F.lit("sem_nome")).otherwise(slug)


# Portuguese month names in calendar order; a title's month is the first one it contains.
MONTH_NAMES = (
    "janeiro", "fevereiro", "março", "abril", "maio", "junho",
    "julho", "agosto", "setembro", "outubro", "novembro", "dezembro",
)
NO_MONTH = 99


def month_number(name: Column | str) -> Column:
    """Month 1-12 of the first Portuguese month name contained in the title, else 99."""
    lowered = F.lower(col_of(name))
    expr = F.lit(NO_MONTH)
    for number, month in reversed(list(enumerate(MONTH_NAMES, start=1))):
        expr = F.when(lowered.contains(month), F.lit(number)).otherwise(expr)
    return F.when(lowered.isNull(), F.lit(NO_MONTH)).otherwise(expr)


def url_origin(url: Column | str) -> Column:
    """Scheme and host of a URL: everything before the first '/' after '://'."""
    return F.regexp_extract(col_of(url), r"^(.*?://[^/]*)", 1)


def url_extension(url: Column | str, default: str = ".csv") -> Column:
    """Suffix of the last path segment (leading dots ignored), else ``default``."""
    path = F.regexp_extract(col_of(url), r"^(?:[^:/?#]*://[^/?#]*)?([^?#]*)", 1)
    segment = F.regexp_replace(F.substring_index(path, "/", -1), r"^\.+", "")
    return F.when(segment.contains("."), F.concat(F.lit("."), F.substring_index(segment, ".", -1))).otherwise(
        F.lit(default)
    )


def whole_json(text: Column | str) -> Column:
    """Whether a text is one JSON value and nothing else. The parser itself ignores what
    follows a value, but not what stands between it and another element of a list."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), col_of(text), F.lit(",1]"))) == 2, F.lit(False))
