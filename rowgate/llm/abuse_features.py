"""Dense features for abuse detection: lexicon hits, second-person targeting, capitals, punctuation and obfuscation."""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntEnum
from functools import cached_property

import numpy as np
import pyarrow as pa

from rowgate.llm.arrays import Ragged
from rowgate.llm.words import WordSpans, hash_spans, isin_bytes, join_texts

# Common English insults and profanity.
INSULTS = """
    asshole bastard bitch bullshit clown coward creep cretin degenerate dickhead disgusting dumb dumbass filth
    fool freak fuck fucker fucking garbage hypocrite idiot idiotic idiots imbecile jackass jerk liar loser losers
    lunatic moron morons parasite pathetic prick scum scumbag shit slut stupid trash ugly vermin whore worthless
""".split()

# Words for "you" and "your" in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself yourselves u ur
    du dich dir dein deine euch euer
    tu toi te tes vous votre vos
    tú ti tus usted ustedes vosotros
""".split()

# Leetspeak digits and symbols, and the letters they replace.
_DISGUISES, _DISGUISED = b"013457@$", b"oieastas"

FEATURES = (
    "log_words",
    "listed_density",
    "strong_density",
    "weak_density",
    "strong_hits",
    "weak_hits",
    "peak_hits",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "shouted_word_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "stretched_letter_rate",
)

_STEM_BYTES = (4, 5, 7)
_PROXIMITY_WINDOW_WORDS = 5
_PEAK_WINDOW_WORDS = 100
_FILTER_MASK = (1 << 20) - 1
_CAPITALS = string.ascii_uppercase.encode()
_LETTERS = string.ascii_letters.encode() + bytes(range(128, 256))
_SEPARATORS = bytes(
    byte
    for byte in range(256)
    if byte not in _LETTERS + string.digits.encode() + b"@$*"
)
_DEOBFUSCATION_TABLE = bytes.maketrans(_DISGUISES, _DISGUISED)


class Tier(IntEnum):
    """Confidence that a term is abusive. Each tier's features also count hits from higher tiers."""

    WEAK = 1
    STRONG = 2
    LISTED = 3


@dataclass(frozen=True)
class Lexicon:
    """Hashes of words and word stems in ascending order, each with its tier."""

    terms: np.ndarray
    tiers: np.ndarray

    @classmethod
    def of_words(cls, words: Iterable[str]) -> Lexicon:
        terms = np.unique(
            hash_words_and_stems(split_words(pa.array(words, pa.string())))[0]
        )
        return cls(terms, np.full(len(terms), Tier.LISTED, np.int8))

    def extended(self, terms: np.ndarray, tiers: np.ndarray) -> Lexicon:
        """Return a new lexicon with the given terms added. Existing terms keep their tier."""
        terms, first_indices = np.unique(
            np.concatenate([self.terms, terms]), return_index=True
        )
        return Lexicon(
            terms, np.concatenate([self.tiers, tiers.astype(np.int8)])[first_indices]
        )

    def tiers_of(self, terms: np.ndarray) -> np.ndarray:
        """Return the tier of each term, or 0 if it is not in the lexicon."""
        tiers = np.zeros(len(terms), np.int8)
        candidates = np.flatnonzero(self._filter[terms.view(np.int64) & _FILTER_MASK])
        indices = np.searchsorted(self.terms[:-1], terms[candidates])
        tiers[candidates] = np.where(
            self.terms[indices] == terms[candidates], self.tiers[indices], 0
        )
        return tiers

    @cached_property
    def _filter(self) -> np.ndarray:
        bitmap = np.zeros(_FILTER_MASK + 1, bool)
        bitmap[self.terms & _FILTER_MASK] = True
        return bitmap


def split_words(texts: pa.Array) -> WordSpans:
    """Split texts into words, stripping punctuation, including Latin-1 marks such as ¡ and typographic quotes."""
    data, text_offsets = join_texts(texts)
    codes = np.frombuffer(data, np.uint8).copy()
    marks = np.flatnonzero(codes == 0xC2)
    quotes = np.flatnonzero((codes[:-1] == 0xE2) & (codes[1:] == 0x80))
    for positions in (marks, marks + 1, quotes, quotes + 1, quotes + 2):
        codes[positions] = ord(" ")
    return WordSpans.split(codes.tobytes(), text_offsets, _SEPARATORS)


def hash_words_and_stems(words: WordSpans) -> list[np.ndarray]:
    """Hash each lowercased, deobfuscated word and its prefix stems. Words shorter than a stem reuse the word hash."""
    codes = np.frombuffer(
        words.data.lower().translate(_DEOBFUSCATION_TABLE), np.uint8
    ).copy()
    accented = np.flatnonzero(codes == 0xC3) + 1
    codes[accented[codes[accented] < 0x9F]] |= 0x20
    normalized = codes.tobytes()
    lengths = words.ends - words.starts
    terms = [hash_spans(normalized, words.starts, lengths)]
    for size in _STEM_BYTES:
        stemmable = np.flatnonzero(lengths >= size)
        terms.append(terms[0].copy())
        terms[-1][stemmable] = ~hash_spans(
            normalized, words.starts[stemmable], np.full(len(stemmable), size)
        )
    return terms


def extract_abuse_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row of :data:`FEATURES` per text, computed over the full text. Null or empty texts get all zeros."""
    words = split_words(texts)
    features = {
        "log_words": np.log1p(words.counts),
        **_extract_lexical_features(words, lexicon),
        **_extract_style_features(words),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _extract_lexical_features(
    words: WordSpans, lexicon: Lexicon
) -> dict[str, np.ndarray]:
    terms = hash_words_and_stems(words)
    tiers = np.maximum.reduce([lexicon.tiers_of(hashes) for hashes in terms])
    n_words = np.maximum(words.counts, 1)

    def find_positions(mask: np.ndarray) -> Ragged:
        """Return the positions of words selected by ``mask``, offset per text so that no window spans two texts."""
        matches = Ragged(np.arange(len(mask)), words.offsets).where(mask)
        return Ragged(
            matches.values + matches.owners * _PEAK_WINDOW_WORDS, matches.offsets
        )

    def count_nearby(
        positions: Ragged, anchors: Ragged, before: int, after: int
    ) -> np.ndarray:
        window_starts = np.searchsorted(positions.values, anchors.values - before)
        return (
            np.searchsorted(positions.values, anchors.values + after, side="right")
            - window_starts
        )

    listed, strong, weak = (
        find_positions(tiers >= tier) for tier in (Tier.LISTED, Tier.STRONG, Tier.WEAK)
    )
    pronouns = find_positions(_SECOND_PERSON_LEXICON.tiers_of(terms[0]) > 0)
    targeted_hits = strong.where(
        count_nearby(pronouns, strong, _PROXIMITY_WINDOW_WORDS, _PROXIMITY_WINDOW_WORDS)
        > 0
    )
    return {
        "listed_density": listed.sizes / n_words,
        "strong_density": strong.sizes / n_words,
        "weak_density": weak.sizes / n_words,
        "strong_hits": strong.sizes,
        "weak_hits": weak.sizes,
        "peak_hits": Ragged(
            count_nearby(strong, strong, 0, _PEAK_WINDOW_WORDS - 1), strong.offsets
        ).reduce(np.maximum),
        "second_person_density": pronouns.sizes / n_words,
        "second_person_proximity": targeted_hits.sizes / np.maximum(strong.sizes, 1),
    }


def _extract_style_features(words: WordSpans) -> dict[str, np.ndarray]:
    codes = np.frombuffer(words.data, np.uint8)
    is_letter = isin_bytes(words.data, _LETTERS)
    is_upper = isin_bytes(words.data, _CAPITALS)
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.diff(words.text_offsets)

    def count_per_text(
        mask: np.ndarray, offsets: np.ndarray = words.text_offsets
    ) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    is_caps_word = (
        is_upper[words.starts]
        & is_upper[words.ends - 1]
        & (words.ends - words.starts > 1)
    )
    is_elongated = (
        is_letter[2:] & (codes[2:] == codes[1:-1]) & (codes[2:] == codes[:-2])
    )
    return {
        "capital_rate": count_per_text(is_upper) / n_bytes,
        "shouted_word_rate": count_per_text(is_caps_word, words.offsets) / n_words,
        "punctuation_rate": count_per_text(
            isin_bytes(words.data, string.punctuation.encode())
        )
        / n_bytes,
        "exclamation_rate": count_per_text(codes == ord("!")) / n_words,
        "obfuscation_rate": count_per_text(
            isin_bytes(words.data, _DISGUISES + b"*#!")[:-1] & is_letter[1:]
        )
        / n_words,
        "stretched_letter_rate": count_per_text(is_elongated) / n_words,
    }


_SECOND_PERSON_LEXICON = Lexicon.of_words(SECOND_PERSON_PRONOUNS)
