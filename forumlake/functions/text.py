"""Name normalization and text length validation."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from forumlake.schema import MAX_CONTENT_BYTES, MAX_NAME_CHARS

# Code points of the scripts that use diacritics, from Latin-1 through kana.
_ACCENTED_CODE_POINTS = range(0x00C0, 0x3100)


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Build ``translate`` arguments that map accented letters to base letters and remove combining marks."""
    replacements = {"ς": "σ"}
    combining_marks = []
    for character in map(chr, _ACCENTED_CODE_POINTS):
        decomposed = unicodedata.normalize("NFD", character)
        base = "".join(part for part in decomposed if not unicodedata.combining(part))
        if not base:
            combining_marks.append(character)
        elif len(base) == 1 and base != character and character == character.lower():
            replacements[character] = base
    return "".join([*replacements, *combining_marks]), "".join(replacements.values())


def name_key(name: Column | str) -> Column:
    """Normalize a name to a case- and accent-insensitive key. Whitespace is significant.

    The key is a plain string rather than a collated one, because Spark only supports sort-merge joins
    on collated strings, while plain keys also allow hash and broadcast joins.
    """
    lowercased = F.lower(name)
    is_ascii = F.octet_length(name) == F.char_length(name)
    return F.when(is_ascii, lowercased).otherwise(
        F.translate(lowercased, *_build_accent_translation())
    )


def name_too_long(name: Column | str) -> Column:
    return F.char_length(name) > MAX_NAME_CHARS


def content_too_long(content: Column | str) -> Column:
    return F.octet_length(content) > MAX_CONTENT_BYTES
