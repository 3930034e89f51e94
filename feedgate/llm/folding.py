"""Normalize obfuscated words.

Handles case, homoglyphs, leetspeak, invisible characters, strikethrough and stacked combining marks,
repeated letters, and spaced-out letters.
"""

from __future__ import annotations

import re
import unicodedata

# Lowercase Cyrillic, Greek and small-capital letters, keyed by the Latin letter they resemble.
HOMOGLYPHS = {
    "a": "аαɑᴀ",
    "b": "вβʙ",
    "c": "сᴄ",
    "d": "ԁᴅ",
    "e": "еεᴇ",
    "f": "ꜰ",
    "g": "ɡɢ",
    "h": "нһʜ",
    "i": "іιıɪ",
    "j": "јᴊ",
    "k": "кκᴋ",
    "l": "ӏʟ",
    "m": "мμᴍ",
    "n": "ηɴ",
    "o": "оοᴏ",
    "p": "рρᴘ",
    "q": "ԛ",
    "r": "ʀ",
    "s": "ѕꜱ",
    "t": "тτᴛ",
    "u": "υᴜ",
    "v": "νᴠ",
    "w": "ԝωᴡ",
    "x": "хχ",
    "y": "уγʏ",
    "z": "ζᴢ",
}
# Digits and symbols, keyed by the letter they replace. "1" can mean "i" or "l", so "l" is also mapped to "i".
LEET_SUBSTITUTIONS = {
    "a": "4@",
    "b": "8",
    "e": "3",
    "g": "9",
    "i": "1!|l",
    "o": "0",
    "s": "5$",
    "t": "7",
}
LEET_SYMBOLS = "@$!|"

# Match numbers, prices and plain punctuation. Symbols count as leetspeak only inside a word, except that
# one or two "$" also count at its start or end.
_NUMBER = re.compile(r" [\d@$!|]*\d[\d@$!|]*(?= )")
_PUNCTUATION = re.compile(
    r"[@$!|](?:(?<= [@!|])(?!\$)|(?<= \$)\$?(?= )|(?<=[@!|])[@!|]*(?= )|(?<=\$)\$\$+)"
)
# Match four or more space-separated characters, and runs of three or more of the same letter.
_SPACED_LETTERS = re.compile(r" \S(?: \S){3,}(?= )")
_REPEATED_LETTERS = re.compile(r"([a-z])\1\1+")
# Combining marks for Latin, Greek and Cyrillic. NFKC has already composed ordinary accents with their letters.
_COMBINING_MARKS = range(0x300, 0x370)
_LEET_TABLE = str.maketrans(
    {
        char: letter
        for letter, substitutes in LEET_SUBSTITUTIONS.items()
        for char in substitutes
    }
)


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each entry on first lookup."""

    def __missing__(self, code_point: int) -> str | None:
        char = chr(code_point)
        category = unicodedata.category(char)
        is_dropped = category == "Cf" or code_point in _COMBINING_MARKS
        self[code_point] = (
            None
            if is_dropped
            else char if category[0] in "LMN" or char in LEET_SYMBOLS else " "
        )
        return self[code_point]


_TRANSLATION_TABLE = _LazyTranslationTable(
    {ord(glyph): letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs}
)


def normalize_words(text: str) -> list[str]:
    """Split text into normalized alphanumeric tokens, replacing numbers with ``#``.

    Accents are preserved because they distinguish words in most languages. Ambiguous obfuscations produce both
    variants: a repeated letter is collapsed to a single and a double letter, and a spaced-out word is returned
    with and without its first letter, which may be a word itself.
    """
    padded = f" {unicodedata.normalize('NFKC', text).casefold().translate(_TRANSLATION_TABLE)} "
    padded = _SPACED_LETTERS.sub(_join_spaced_letters, padded)
    if _REPEATED_LETTERS.search(padded):
        padded = " ".join(map(_collapse_repeated_letters, padded.split(" ")))
    return (
        _NUMBER.sub(" #", _PUNCTUATION.sub(" ", padded)).translate(_LEET_TABLE).split()
    )


def _join_spaced_letters(letters: re.Match) -> str:
    word = letters[0].replace(" ", "")
    return f" {word} {word[1:]}" if any(map(str.isalpha, word)) else letters[0]


def _collapse_repeated_letters(word: str) -> str:
    collapsed, n_runs = _REPEATED_LETTERS.subn(r"\1", word)
    return (
        " ".join([collapsed, _REPEATED_LETTERS.sub(r"\1\1", word)]) if n_runs else word
    )
