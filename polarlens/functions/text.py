"""Column expressions for post text: emoji and tag removal, tokens, handles.

All patterns avoid look-around so the same strings also run on RE2-based
engines; Spark evaluates them with Java regular expressions, JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points treated as emoji on their own: the Emoji=Yes characters of the
# Basic Multilingual Plane (bare digits, '#' and '*' left out) followed by the
# pictographic blocks of the supplementary planes.  Skin-tone modifiers and
# regional indicators (flag halves) fall inside the supplementary blocks.
EMOJI_CODE_POINTS = (
    "\\x{00A9}\\x{00AE}\\x{203C}\\x{2049}\\x{2122}\\x{2139}\\x{2194}-\\x{2199}"
    "\\x{21A9}-\\x{21AA}\\x{231A}-\\x{231B}\\x{2328}\\x{23CF}\\x{23E9}-\\x{23F3}"
    "\\x{23F8}-\\x{23FA}\\x{24C2}\\x{25AA}-\\x{25AB}\\x{25B6}\\x{25C0}"
    "\\x{25FB}-\\x{25FE}\\x{2600}-\\x{2604}\\x{260E}\\x{2611}\\x{2614}-\\x{2615}"
    "\\x{2618}\\x{261D}\\x{2620}\\x{2622}-\\x{2623}\\x{2626}\\x{262A}"
    "\\x{262E}-\\x{262F}\\x{2638}-\\x{263A}\\x{2640}\\x{2642}\\x{2648}-\\x{2653}"
    "\\x{265F}-\\x{2660}\\x{2663}\\x{2665}-\\x{2666}\\x{2668}\\x{267B}"
    "\\x{267E}-\\x{267F}\\x{2692}-\\x{2697}\\x{2699}\\x{269B}-\\x{269C}"
    "\\x{26A0}-\\x{26A1}\\x{26A7}\\x{26AA}-\\x{26AB}\\x{26B0}-\\x{26B1}"
    "\\x{26BD}-\\x{26BE}\\x{26C4}-\\x{26C5}\\x{26C8}\\x{26CE}-\\x{26CF}\\x{26D1}"
    "\\x{26D3}-\\x{26D4}\\x{26E9}-\\x{26EA}\\x{26F0}-\\x{26F5}\\x{26F7}-\\x{26FA}"
    "\\x{26FD}\\x{2702}\\x{2705}\\x{2708}-\\x{270D}\\x{270F}\\x{2712}\\x{2714}"
    "\\x{2716}\\x{271D}\\x{2721}\\x{2728}\\x{2733}-\\x{2734}\\x{2744}\\x{2747}"
    "\\x{274C}\\x{274E}\\x{2753}-\\x{2755}\\x{2757}\\x{2763}-\\x{2764}"
    "\\x{2795}-\\x{2797}\\x{27A1}\\x{27B0}\\x{27BF}\\x{2934}-\\x{2935}"
    "\\x{2B05}-\\x{2B07}\\x{2B1B}-\\x{2B1C}\\x{2B50}\\x{2B55}\\x{3030}\\x{303D}"
    "\\x{3297}\\x{3299}"
    "\\x{1F004}\\x{1F0CF}\\x{1F170}-\\x{1F251}\\x{1F300}-\\x{1F64F}"
    "\\x{1F680}-\\x{1F6FF}\\x{1F7E0}-\\x{1F7FF}\\x{1F900}-\\x{1F9FF}"
    "\\x{1FA70}-\\x{1FAFF}"
)

# Characters that only ever belong to an emoji sequence: variation selector
# 16, the combining keycap and the tag characters of subdivision flags.
EMOJI_COMPONENTS = "\\x{FE0F}\\x{20E3}\\x{E0020}-\\x{E007F}"

_PIECE = "[" + EMOJI_CODE_POINTS + EMOJI_COMPONENTS + "]"

# A keycap ('#', '*' or a digit, an optional U+FE0F, then U+20E3) or a run of
# emoji pieces, possibly joined into one sequence by U+200D.
EMOJI_PATTERN = "[#*0-9]\\x{FE0F}?\\x{20E3}|" + _PIECE + "+(?:\\x{200D}" + _PIECE + "+)*"

# Runs of characters that can never start or belong to an emoji: ASCII other
# than '#', '*' and digits, letters of any script, and separators.  Matching
# them first (and writing them back) lets the engine skip ordinary text
# without testing every emoji range at each character.
# U+2139 is a letter to Unicode, but an emoji here.
_PLAIN_RUN = "([\\x00-\\x22\\x24-\\x29\\x2B-\\x2F\\x3A-\\x7F\\p{L}\\p{Z}&&[^\\x{2139}]]+)"
EMOJI_SCAN_PATTERN = _PLAIN_RUN + "|" + EMOJI_PATTERN

# A hashtag or mention: '#' or '@' and the ASCII word characters after it.
TAG_PATTERN = "[#@][A-Za-z0-9_]+"

# White space as Python's str.split() sees it.
WHITESPACE_PATTERN = (
    "[ \\t\\n\\x0B\\f\\r\\x1C-\\x1F\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+"
)

# The same for Java alone, which looks up single characters in one step; one
# range rules out most of the others.
_WHITESPACE_SCAN = (
    "[ \\t\\n\\x0B\\f\\r\\x1C\\x1D\\x1E\\x1F\\x{85}\\x{A0}[\\x{1680}-\\x{3000}&&"
    "[\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]]]+"
)

# ASCII punctuation, stripped from the ends of a token.
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
PUNCTUATION_CLASS = "[!\"#$%&'()*+,\\-./:;<=>?@\\[\\\\\\]^_`{|}~]"
END_PUNCTUATION_PATTERN = "^" + PUNCTUATION_CLASS + "+|" + PUNCTUATION_CLASS + "+$"

# A mention needs a non-word character (or the start) before its '@'.
MENTION_PATTERN = "(^|[^A-Za-z0-9_])@([A-Za-z0-9_]+)"

# The retweeted handle right after a leading 'RT @'.
RETWEET_PATTERN = "^RT @([A-Za-z0-9_]*)"


def lower_per_char(text: Column) -> Column:
    """Lower-case each character on its own (Unicode simple case mapping).

    Java's full mapping turns U+0130 into two characters and picks a final
    sigma by context; mapping those two letters first leaves every other
    character to ``lower``, which then agrees with the per-character rule.
    """
    for letter, mapped in (("\u0130", "I"), ("\u03a3", "\u03c3")):
        text = F.replace(text, F.lit(letter), F.lit(mapped))
    return F.lower(text)


def remove_emoji(text: Column) -> Column:
    """Delete every emoji; plain runs are matched and written back unchanged.

    A text of ASCII characters alone, with as many bytes as characters, has none.
    """
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, text).otherwise(F.regexp_replace(text, EMOJI_SCAN_PATTERN, "$1"))


def remove_tags(text: Column) -> Column:
    return F.regexp_replace(text, TAG_PATTERN, "")


def clean_text(text: Column) -> Column:
    """Emoji first, then hashtags and mentions; nothing else changes.

    Emoji go first, so an emoji inside a hashtag joins its halves and the
    whole tag is deleted.  NULL stays NULL.
    """
    return remove_tags(remove_emoji(text))


def strip_token(token: Column) -> Column:
    """Strip end punctuation unless two characters or fewer would remain."""
    stripped = F.btrim(token, F.lit(PUNCTUATION))
    return F.when(F.length(stripped) <= 2, token).otherwise(stripped)


def pieces(text: Column) -> Column:
    """Array of the parts between white space, empty ones dropped."""
    return F.filter(F.split(text, _WHITESPACE_SCAN), lambda t: t != F.lit(""))


def tokens(text: Column) -> Column:
    """Array of tokens: split on white space, empty pieces dropped, ends stripped."""
    return F.transform(pieces(text), strip_token)


def is_upper(token: Column) -> Column:
    """True when the token has a cased letter and no lower-case one."""
    return (F.upper(token) == token) & (lower_per_char(token) != token)


def is_retweet(content: Column) -> Column:
    """A retweet starts with 'RT @' exactly; NULL content is not one."""
    return F.coalesce(content.startswith("RT @"), F.lit(False))


def retweeted_handle(content: Column) -> Column:
    """Lower-cased handle after a leading 'RT @', NULL when there is none."""
    handle = lower_per_char(F.regexp_extract(content, RETWEET_PATTERN, 1))
    return F.when(is_retweet(content) & (handle != F.lit("")), handle)


def mentions(content: Column) -> Column:
    """Array of lower-cased handles of every mention in the text."""
    return F.transform(F.regexp_extract_all(content, F.lit(MENTION_PATTERN), 2), lower_per_char)


def whitespace_normalised(text: Column) -> Column:
    """Runs of white space made one blank, ends trimmed."""
    return F.trim(F.regexp_replace(text, WHITESPACE_PATTERN, " "))
