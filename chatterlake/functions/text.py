"""Text cleaning and extraction functions."""

import html
import re
import string

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one Unicode whitespace character or one of the four ASCII separators.
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"

# HTML entities emitted by HN. The ampersand must come last to avoid double decoding.
_COMMON_ENTITIES = {
    "&quot;": '"',
    "&#x27;": "'",
    "&#x2F;": "/",
    "&lt;": "<",
    "&gt;": ">",
    "&amp;": "&",
}
_UNCOMMON_ENTITY_PATTERN = "&(?!{})".format(
    "|".join(entity[1:] for entity in _COMMON_ENTITIES)
)

# Well-formed UTF-8 byte sequences, as defined in RFC 3629.
_UTF8_SEQUENCES = (
    r"[\x00-\x7f]+",
    r"[\xc2-\xdf][\x80-\xbf]",
    r"\xe0[\xa0-\xbf][\x80-\xbf]",
    r"[\xe1-\xec][\x80-\xbf]{2}",
    r"\xed[\x80-\x9f][\x80-\xbf]",
    r"[\xee-\xef][\x80-\xbf]{2}",
    r"\xf0[\x90-\xbf][\x80-\xbf]{2}",
    r"[\xf1-\xf3][\x80-\xbf]{3}",
    r"\xf4[\x80-\x8f][\x80-\xbf]{2}",
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return F.regexp_extract(
        text, rf"(?s)\A{WHITESPACE_PATTERN}*+(.*)(?<!{WHITESPACE_PATTERN})", 1
    )


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_prefixed_words(text: Column, prefix: str) -> Column:
    """Extract ASCII words that follow a ``prefix`` such as ``#``, ignoring mid-word matches."""
    return F.regexp_extract_all(text, F.lit(rf"(?<!\w){re.escape(prefix)}(\w+)"))


def link_host(url: Column) -> Column:
    """Extract an HTTP(S) URL's lowercase host without a leading ``www.``; empty for other text."""
    return ascii_lower(F.regexp_extract(url, r"(?i)\Ahttps?://(?:www\.)?([^/?#:]*)", 1))


def decode_utf8(data: Column) -> Column:
    """Decode UTF-8, dropping invalid bytes but preserving any U+FFFD already in the input."""
    valid_pattern = "((?:{})*+)".format("|".join(_UTF8_SEQUENCES))
    valid_bytes = F.regexp_replace(
        F.decode(data, "ISO-8859-1"), valid_pattern + r"[\x80-\xff]?", "$1"
    )
    raw_text = data.cast("string")
    repaired_text = F.encode(valid_bytes, "ISO-8859-1").cast("string")
    return F.when(F.is_valid_utf8(raw_text), raw_text).otherwise(repaired_text)


def decode_entities(text: Column) -> Column:
    """Decode one level of HTML5 entities.

    Spark has no HTML5 decoder. Strings containing only common entities are decoded in the JVM;
    only the remaining strings are sent to a Python UDF.
    """

    # Nested so it is pickled by value and executors do not need this package installed.
    @F.arrow_udf("string")
    def unescape(texts: pa.Array) -> pa.Array:
        decoded = [value and html.unescape(value) for value in texts.to_pylist()]
        return pa.array(decoded, pa.string())

    # Truncate decimal entities to stay within Python's integer string conversion limit.
    # Eight digits is already outside the Unicode range.
    sanitized = F.regexp_replace(text, r"&#0*(\d{1,8})\d*", "&#$1")
    jvm_decoded = text
    for entity, character in _COMMON_ENTITIES.items():
        jvm_decoded = F.replace(jvm_decoded, F.lit(entity), F.lit(character))
    return F.coalesce(
        unescape(F.when(text.rlike(_UNCOMMON_ENTITY_PATTERN), sanitized)), jvm_decoded
    )


def html_to_text(text: Column) -> Column:
    """Convert an HTML fragment to plain text, returning null if the result is empty.

    Entities are decoded before tags are stripped, so escaped tags are removed too. Consecutive
    tags and spaces collapse to a single space; line breaks are preserved.
    """
    # Match an unclosed bracket through the end of the string so the rest is scanned only once.
    without_tags = F.regexp_replace(
        decode_entities(text), r"<[^>]++>|(<[^>]*+\z)", "$1 "
    )
    return null_if_empty(strip(F.regexp_replace(without_tags, "  +", " ")))
