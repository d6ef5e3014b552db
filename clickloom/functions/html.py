"""Column expressions for identifying numbered pages and extracting their link targets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The href pattern runs on raw text, so it also matches HTML comments and data-href attributes.
# It consumes the whole href but captures only an integer before any dot. Explicit upper/lowercase character classes
# avoid case-folding the entire text.
_HREF_CHAR = r"""[^"'>\s]"""
_NUMERIC_HREF = rf"([+-]?0*[0-9]{{1,19}})(?:\.{_HREF_CHAR}*|(?!{_HREF_CHAR}))"
HREF_PATTERN = rf"""[hH][rR][eE][fF](?U)\s*=\s*["']?(?:{_NUMERIC_HREF}|{_HREF_CHAR}+)"""


def href_targets(content: Column) -> Column:
    """Extract numeric link targets from page content, preserving document order and duplicates.

    ``12``, ``+12``, ``012.html`` and ``12.html#x`` all parse as 12. ``/12.html``, ``12#x`` and numbers
    that overflow 64 bits are skipped. Invalid UTF-8 bytes are replaced rather than rejected.
    """
    hrefs = F.regexp_extract_all(
        F.make_valid_utf8(content.cast("string")), F.lit(HREF_PATTERN)
    )
    targets = F.transform(F.array_remove(hrefs, ""), lambda href: href.try_cast("long"))
    return F.array_compact(targets)


def is_html_in_folder(object_name: Column, prefix: str) -> Column:
    """Check whether the object is a ``.html`` file directly under ``prefix``, such as ``web/``."""
    in_subfolder = F.substr(object_name, F.lit(len(prefix) + 1)).contains("/")
    return (
        object_name.startswith(prefix) & object_name.endswith(".html") & ~in_subfolder
    )


def page_number(object_name: Column, prefix: str) -> Column:
    """Extract the page number from ``<prefix><1 to 18 digits>.html``, or return null if the name does not match."""
    digits = F.regexp_substr(
        F.substr(object_name, F.lit(len(prefix) + 1)),
        F.lit(r"^[0-9]{1,18}(?=\.html\z)"),
    )
    return F.when(object_name.startswith(prefix), digits.cast("long"))
