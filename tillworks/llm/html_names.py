"""Keywords and tokenization for classifying HTML elements by class, id and role."""

from __future__ import annotations

import re
from functools import lru_cache

# Keywords that identify ads and other boilerplate.
ADVERT_NAMES = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising promo sponsor sponsored".split()
)
BOILERPLATE_NAMES = ADVERT_NAMES | set(
    "banner breadcrumb breadcrumbs byline comment comments complementary consent contentinfo "
    "cookie cookies copyright dialog disclaimer discussion foot footer gdpr header hidden masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup related replies "
    "reply share sharing side sidebar signup social subscribe tags teaser toolbar topbar "
    "widget".split()
)
# Keywords that identify page or article headers, and the main content and its parts.
HEADER_NAMES = frozenset("header masthead banner topbar".split())
CONTENT_NAMES = frozenset(
    "article body caption content entry intro lead main para paragraph post quote section story "
    "text".split()
)
# Prefixes and suffixes that are often joined to a keyword without a separator.
PREFIXES = "main page reader site sub top user".split()
SUFFIXES = "area banner bar block box container form links list section slot unit wrapper".split()

_WORD_BOUNDARY = re.compile(r"(?<=[a-z]{2})(?=[A-Z][a-z])|_")
# Classes such as `has-sidebar` or `tag-social` describe an element's contents, not the element.
_MODIFIER_CLASS = re.compile(r"\b(?:has|no|with|without|category|tag)-\S+")
_WORD = re.compile(r"\b([a-z]+)\d*\b")
_COMPOUND = re.compile(
    "(?:{})?({})(?:{})?".format(
        *map("|".join, (PREFIXES, sorted(BOILERPLATE_NAMES), SUFFIXES))
    )
)


@lru_cache(maxsize=4096)
def name_words(names: str) -> frozenset[str]:
    """Tokenize names such as `ad-slot`, `adSlot` or `adslot2`. Generated names yield no words."""
    words = _WORD.findall(
        _MODIFIER_CLASS.sub("", _WORD_BOUNDARY.sub("-", names).lower())
    )
    return frozenset(
        match[1] if (match := _COMPOUND.fullmatch(word)) else word for word in words
    )
