"""Minimal regex-based parsing of flat, machine-generated HTML tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleettrail.functions.numbers import trimmed

# Matches the rest of a tag. Quoted attribute values may contain ">".
_TAG_REMAINDER_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>"""
_AFTER_TAG_NAME_PATTERN = rf"(?:>|\s{_TAG_REMAINDER_PATTERN})"

# HTML entities used in the pages. The ampersand comes last to avoid double decoding.
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&amp;": "&"}


def tags(html: Column, tag_pattern: str) -> Column:
    """Extract the tags whose name matches ``tag_pattern``, in order and lowercased, e.g. "table", "/table"."""
    matches = F.regexp_extract_all(
        F.coalesce(html, F.lit("")),
        F.lit(f"<(?i)(/?(?:{tag_pattern})){_AFTER_TAG_NAME_PATTERN}"),
        1,
    )
    return F.transform(matches, lambda tag: F.lower(tag))


def extract_inner_html(html: Column, tag_pattern: str) -> Column:
    """Extract the inner HTML of each element whose name matches ``tag_pattern``. Closing tags are optional."""
    content_pattern = rf"((?:[^<]++|<(?!/?(?:{tag_pattern}|table)[\s>]))*+)"
    return F.regexp_extract_all(
        html, F.lit(f"(?i)<{tag_pattern}{_AFTER_TAG_NAME_PATTERN}{content_pattern}"), 1
    )


def extract_text(inner_html: Column) -> Column:
    """Strip tags, decode entities and trim whitespace. Return an empty string if no text remains."""
    text = F.regexp_replace(inner_html, f"<{_TAG_REMAINDER_PATTERN}", "")
    for entity, character in _ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return trimmed(
        F.when(inner_html.contains("<") | inner_html.contains("&"), text).otherwise(
            inner_html
        )
    )
