"""Typed tokenization of texts, and templates that replace numbers, names and units with slots.

A token is an unsigned 64-bit hash of its case-folded text, with its kind in the lowest bits.
Punctuation and whitespace only delimit tokens, so formatting and quoting are ignored.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from txnlab.llm.texts import lengths_to_offsets, utf8_view

WORD, NUMBER, NAME, UNIT = range(4)
KIND_MASK = 3

# Numbers that are spelled out.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
"""

# Units of length, mass, volume, time, speed, currency and proportion. Slashes separate aliases.
UNITS = """
    mm/millimeter/millimeters cm/centimeter/centimeters meter/meters/metre/metres
    km/kilometer/kilometers/kilometre/kilometres inch/inches ft/foot/feet yard/yards mile/miles
    mg/milligram/milligrams g/gram/grams kg/kilogram/kilograms ton/tons/tonne/tonnes
    oz/ounce/ounces lb/lbs/pound/pounds ml/milliliter/milliliters liter/liters/litre/litres
    cup/cups gallon/gallons second/seconds minute/minutes hour/hours day/days week/weeks
    month/months year/years mph kph cent/cents $/usd/dollar/dollars €/eur/euro/euros £/gbp ¥/yen
    %/percent °/degree/degrees
"""

# Words that are often capitalized at the start of a sentence and must not be treated as names.
SENTENCE_OPENERS = """
    a after all an and are as at before but by calculate can compute did do does each every explain
    find for from given how i if in is it its let my now on so solve some suppose that the their
    then there these they this to we what when where which while who why with you
"""

# Pronouns vary with the names they refer to, so they are all normalized to one token.
PRONOUNS = "he she him her his hers himself herself"

_OTHER, _LETTER, _DIGIT, _LONE, _POINT = range(5)

# Unit symbols and scripts written without spaces produce one token per character.
_CHAR_CLASS_PATTERNS = {
    _LETTER: r"[\p{L}\p{M}]",
    _DIGIT: r"\p{N}",
    _LONE: r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Sc}%°]",
    _POINT: r"[.,:/]",
}

_HASH_BASE = 0x9E3779B97F4A7C15


class Tokens(NamedTuple):
    """Flattened tokens for a batch of texts. Text ``i`` starts at ``offsets[i]``."""

    values: np.ndarray
    offsets: np.ndarray
    close: (
        np.ndarray
    )  # Whether exactly one character separates a token from the previous one.


class Template(NamedTuple):
    """Tokens with each name, number or unit collapsed into one slot, even if it is multi-word."""

    symbols: np.ndarray  # A word's token, or a slot's kind.
    values: np.ndarray  # Hash of the slot's content, with the kind in the lowest bits.
    offsets: np.ndarray
    sources: (
        np.ndarray
    )  # Index of each symbol's first token, followed by the end offset.


class TokenReader:
    """Tokenizes Arrow strings into :class:`Tokens` using code point lookup tables."""

    def __init__(self):
        self._folded = np.arange(0x110000, dtype=np.uint32)
        all_chars = self._folded.tobytes().decode("utf-32-le", "surrogatepass")
        self._classes = np.zeros(len(all_chars), np.uint8)
        for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
            for run in regex.finditer(f"{pattern}+", all_chars):
                self._classes[run.start() : run.end()] = char_class
        self._capital = np.zeros(len(all_chars), bool)
        for char in regex.findall(r"\p{Cased}", all_chars):
            self._folded[ord(char)] = ord(char.casefold()[0])
            self._capital[ord(char)] = char.isupper()

        lexicon = {word: (word, WORD) for word in SENTENCE_OPENERS.split()}
        lexicon |= dict.fromkeys(PRONOUNS.split(), ("he", WORD))
        lexicon |= {word: (word, NUMBER) for word in NUMBER_WORDS.split()}
        for aliases in (unit.split("/") for unit in UNITS.split()):
            lexicon |= dict.fromkeys(aliases, (aliases[0], UNIT))
        canonical, kinds = zip(*lexicon.values(), strict=True)
        self._listed = pa.array(self._spell(pa.array(lexicon)).values >> 2)
        self._meanings = self._spell(pa.array(canonical)).values >> 2 << 2 | np.uint64(
            kinds
        )

    def __call__(self, texts: pa.Array) -> Tokens:
        tokens = self._spell(pc.replace_substring(texts, "ß", "ss"))
        indices = pc.index_in(tokens.values >> 2, self._listed).fill_null(-1).to_numpy()
        return tokens._replace(
            values=np.where(indices < 0, tokens.values, self._meanings[indices])
        )

    def _spell(self, texts: pa.Array) -> Tokens:
        """Tokenize by surface form only: digits are numbers and capitalized words are names."""
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n\n")
        joined_text = "\n\n" + str(utf8_view(terminated)[0].data, "utf-8")
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32)

        classes = self._classes.take(code_points)
        separators = np.flatnonzero(classes == _POINT)
        in_number = (classes[separators - 1] == _DIGIT) & (
            classes[separators + 1] == _DIGIT
        )
        classes[separators] = np.where(in_number, _DIGIT, _OTHER)
        boundaries = (
            np.flatnonzero((classes[1:] != classes[:-1]) | (classes[1:] == _LONE)) + 1
        )
        token_runs = np.flatnonzero(classes[boundaries])
        starts = boundaries[token_runs]
        ends = boundaries[token_runs + 1]

        is_name = (
            self._capital[code_points[starts]] & ~self._capital[code_points[ends - 1]]
        )
        kinds = np.where(classes[starts] == _DIGIT, NUMBER, is_name * NAME).view(
            np.uint64
        )
        return Tokens(
            _span_hashes(self._folded.take(code_points), starts, ends) << 2 | kinds,
            np.searchsorted(starts, lengths_to_offsets(pc.utf8_length(terminated))),
            starts - np.append(0, ends)[:-1] == 1,
        )


def canonical_template(tokens: Tokens) -> Template:
    """Replace numbers, names and units with typed slots; "Mary Ann" is one slot, like "Tom"."""
    kinds = tokens.values & KIND_MASK
    continues_slot = tokens.close & (kinds != WORD) & (kinds == np.roll(kinds, 1))
    sources = np.append(np.flatnonzero(~continues_slot), len(kinds))
    hashes = np.diff(
        lengths_to_offsets((tokens.values - kinds).view(np.int64))[sources]
    )
    kinds = kinds[sources[:-1]]
    values = hashes.view(np.uint64) | kinds
    offsets = np.searchsorted(sources, tokens.offsets)
    return Template(np.where(kinds == WORD, values, kinds), values, offsets, sources)


def verbatim_template(tokens: Tokens) -> Template:
    """Convert tokens to a case-insensitive template with no slots."""
    words = tokens.values >> 2 << 2
    return Template(words, words, tokens.offsets, np.arange(len(words) + 1))


def _span_hashes(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each span from prefix sums rescaled to the span's start."""
    powers = np.cumprod(np.full(len(code_points), _HASH_BASE, np.uint64))
    prefix_sums = np.cumsum(code_points * powers)
    scale = powers[len(code_points) - 1 - starts] * np.uint64(
        pow(_HASH_BASE, -len(code_points), 2**64)
    )
    hashes = (prefix_sums[ends - 1] - prefix_sums[starts - 1]) * scale
    return hashes ^ hashes >> 32
