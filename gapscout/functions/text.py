"""Search query normalization, keyword extraction and URL parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# English words that carry no information about the topic of a query or headline.
STOP_WORDS = tuple("""
    a an and are at be been but by can could did do does for from had has have he how in is it its may
    might of on or she should that the they this to was we were what when where who will with would
    """.split())

# Code points with the Unicode White_Space property.
WHITESPACE = "".join(
    chr(code_point)
    for code_point in (
        *range(0x09, 0x0E),
        0x20,
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)

# The lookahead skips the comparisons for words longer than the longest stop word.
_STOP_WORD_PATTERN = (
    f"(?![a-z]{{{max(map(len, STOP_WORDS)) + 1}}})(?:{'|'.join(STOP_WORDS)})(?![a-z])"
)
_WORD_CHAR_PATTERN = r"[\p{L}\p{N}_]"
# Matches each full run of word characters, but captures it only if it is a keyword.
_KEYWORD_PATTERN = f"(?!{_STOP_WORD_PATTERN})([a-z]{{2,}}+)(?!{_WORD_CHAR_PATTERN})|{_WORD_CHAR_PATTERN}+"


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalized(text: Column | str) -> Column:
    """Strip and lowercase text so that queries and names from different sources can be compared."""
    return F.lower(strip(text))


def keywords(text: Column | str) -> Column:
    """Extract an array of distinct keywords from the text. Null text yields an empty array.

    A keyword is a whole word of two or more letters a-z that is not a stop word, so "Don't" yields
    "don", while "café", "ab12" and "ab_cd" yield nothing.
    """
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_KEYWORD_PATTERN), 1
    )
    return F.array_distinct(F.array_remove(words, ""))


def extract_combined_keywords(*texts: Column | str) -> Column:
    """Extract the distinct keywords across several text columns, ignoring nulls."""
    return keywords(F.concat_ws(" ", *texts))


def jaccard_from_sizes(n_shared: Column, n_left: Column, n_right: Column) -> Column:
    """Compute Jaccard similarity from set sizes or weights; 0 if both sets are empty."""
    return F.coalesce(F.try_divide(n_shared, n_left + n_right - n_shared), F.lit(0.0))


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Compute the Jaccard similarity of two arrays of distinct keywords."""
    return jaccard_from_sizes(
        F.size(F.array_intersect(left, right)), F.size(left), F.size(right)
    )


def site_of(page: Column | str) -> Column:
    """Return the lowercased host of a URL, or an empty string if it has no host."""
    return F.lower(F.regexp_extract(page, "://([^/?#]*)", 1))


def bare_url(page: Column | str) -> Column:
    """Remove a URL's query string and fragment so it can be compared with an article's canonical URL."""
    return F.substring_index(F.substring_index(page, "?", 1), "#", 1)
