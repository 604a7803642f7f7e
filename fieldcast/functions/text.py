"""Text expressions for labels, folder names and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: ASCII blanks and control
# separators plus the Unicode space characters.
_WS = r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included.

    ``trim`` only removes spaces, so a tab-prefixed name would survive it.
    """
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def normalize_label(c: Column) -> Column:
    """Lower-case, strip surrounding white space, then turn '_' and '-' into spaces.

    The order matters: ' Garbanzo-Beans ' gives 'garbanzo beans' and
    '_alfalfa' gives ' alfalfa' (the underscore becomes a space after stripping).
    """
    return F.translate(strip_ws(F.lower(c)), "_-", "  ")


def url_path(url: Column) -> Column:
    """The path part of a URL: scheme and host removed, query and fragment cut."""
    no_scheme_host = F.regexp_replace(url, r"^([A-Za-z][A-Za-z0-9+.\-]*:)?//[^/?#]*", "")
    return F.regexp_replace(no_scheme_host, r"[?#].*$", "")


def last_segment(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def file_suffix(name: Column, default: str | None = None) -> Column:
    """The last '.' and what follows, provided a character precedes that dot.

    'a.tar.gz' gives '.gz'; '.png' and 'a' give ``default`` (NULL if none).
    """
    ext = F.regexp_extract(name, r"^.+(\.[^.]*)$", 1)
    fallback = F.lit(default) if default is not None else F.lit(None).cast("string")
    return F.when(ext == "", fallback).otherwise(ext)


def url_file_name(id_col: Column, url: Column) -> Column:
    """'<id><ext>': ext is the URL path's last suffix, case kept, else '.jpg'."""
    return F.concat(id_col.cast("string"), file_suffix(last_segment(url_path(url)), ".jpg"))
