"""Dense features for the toxicity classifier, computed from full texts.

Word-level features are computed once per distinct word in a batch, then summed per text.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FEATURES = (
    "lexicon_density",
    "lexicon_hits",
    "seed_density",
    "learned_word_density",
    "learned_stem_density",
    "evidence_density",
    "strongest_evidence",
    "second_person_rate",
    "addressed_density",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "obfuscated_hits",
    "words",
)

# Common English insults and profanity. Other words and languages are learned from the labels.
SEED_WORDS = tuple(
    """asshole bastard bitch bullshit clown cretin dickhead disgusting dumb dumbass fuck fucker
    fucking idiot idiotic idiots imbecile jerk loser losers moron moronic morons pathetic prick
    scum scumbag shit shitty slut stupid trash whore worthless""".split()
)
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = tuple(
    """you your yours yourself yourselves youre u ur du dich dir dein deine euch euer
    tu toi ton ta tes te vous votre vos tú ti tus usted ustedes vosotros""".split()
)
# A stem is a word prefix of one of these lengths, never the whole word.
STEM_LENGTHS = range(3, 9)

_ADDRESS_WINDOW = 4
_SEPARATORS = bytes.maketrans(b',;:"()[]{}<>/|', b" " * 14)
# Digits and symbols used as substitutes for letters.
_LEETSPEAK_MAP = dict(zip("013457@$!", "oieastasi"))
_OBFUSCATED = r"\pL[0-9@$!*#]+\pL|(?:^|[-._])\pL[-._]\pL[-._]\pL|^[@$0-9]\pL{3}"


class Lexicon(NamedTuple):
    """Seed words, plus learned words and stems mapped to their evidence scores."""

    seeds: tuple[str, ...]
    words: Mapping[str, float]
    stems: Mapping[str, float]


class Words(NamedTuple):
    """The words of a batch of texts in order, each stored as a text index and a spelling index."""

    text_no: np.ndarray
    spelling_no: np.ndarray
    spellings: pa.Array
    obfuscated: np.ndarray
    plain: pa.Array
    """Each spelling normalised to lowercase letters only, with leetspeak decoded."""


def split_words(texts: list[bytes]) -> Words:
    """Split UTF-8 texts on whitespace and separator punctuation."""
    cleaned = [
        text.translate(_SEPARATORS).strip().decode(errors="replace") for text in texts
    ]
    text_array = pa.array([text or None for text in cleaned], pa.large_string())
    word_lists = pc.ascii_split_whitespace(text_array)
    encoded = pc.dictionary_encode(word_lists.flatten())
    is_obfuscated = pc.match_substring_regex(encoded.dictionary, _OBFUSCATED)

    normalised = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), ".!?")
    deobfuscated = normalised.filter(is_obfuscated)
    for symbol, letter in _LEETSPEAK_MAP.items():
        deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
    normalised = pc.replace_with_mask(normalised, is_obfuscated, deobfuscated)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(normalised))
    letters_only = pc.replace_substring_regex(
        normalised.filter(has_non_alpha), r"[^\pL\pM]+", ""
    )
    return Words(
        pc.list_parent_indices(word_lists).to_numpy(),
        encoded.indices.to_numpy(),
        encoded.dictionary,
        _to_numpy(is_obfuscated),
        pc.replace_with_mask(normalised, has_non_alpha, letters_only),
    )


def dense_features(texts: list[bytes], lexicon: Lexicon) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. A text with no words gets all zeros."""
    words = split_words(texts)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        nonzero = np.flatnonzero((values != 0).take(words.spelling_no))
        return np.bincount(
            words.text_no[nonzero], values[words.spelling_no[nonzero]], len(texts)
        )

    def match_spellings(pattern: str) -> np.ndarray:
        return _to_numpy(pc.match_substring_regex(words.spellings, pattern))

    is_seed = _is_in(words.plain, lexicon.seeds)
    word_scores = _lookup_scores(words.plain, lexicon.words)
    stem_scores = _best_stem_scores(words.plain, lexicon.stems)
    evidence = np.maximum(word_scores, stem_scores)
    in_lexicon = is_seed | (evidence > 0)
    is_pronoun = _is_in(words.plain, SECOND_PERSON)

    hits = np.flatnonzero(in_lexicon.take(words.spelling_no))
    max_evidence = np.zeros(len(texts))
    np.maximum.at(max_evidence, words.text_no[hits], evidence[words.spelling_no[hits]])
    windows = hits[:, None] + np.arange(-_ADDRESS_WINDOW, _ADDRESS_WINDOW + 1)
    same_text = words.text_no.take(windows, mode="clip") == words.text_no[hits, None]
    near_pronoun = (
        same_text & is_pronoun[words.spelling_no.take(windows, mode="clip")]
    ).any(axis=1)

    word_counts = np.bincount(words.text_no, minlength=len(texts))
    inverse_counts = 1 / word_counts.clip(min=1)
    features = {
        "lexicon_density": sum_per_text(in_lexicon) * inverse_counts,
        "lexicon_hits": sum_per_text(in_lexicon),
        "seed_density": sum_per_text(is_seed) * inverse_counts,
        "learned_word_density": sum_per_text(word_scores > 0) * inverse_counts,
        "learned_stem_density": sum_per_text(stem_scores > 0) * inverse_counts,
        "evidence_density": sum_per_text(evidence) * inverse_counts,
        "strongest_evidence": max_evidence,
        "second_person_rate": sum_per_text(is_pronoun) * inverse_counts,
        "addressed_density": np.bincount(words.text_no[hits], near_pronoun, len(texts))
        * inverse_counts,
        "capitals_rate": sum_per_text(match_spellings(r"\p{Lu}{2}")) * inverse_counts,
        "exclamation_rate": sum_per_text(match_spellings(r"!|\?\?")) * inverse_counts,
        "punctuation_rate": sum_per_text(match_spellings(r"[\pP\pS]")) * inverse_counts,
        "obfuscation_rate": sum_per_text(words.obfuscated) * inverse_counts,
        "obfuscated_hits": sum_per_text(words.obfuscated & in_lexicon),
        "words": word_counts,
    }
    return np.column_stack([features[name] for name in FEATURES])


def _best_stem_scores(words: pa.Array, stems: Mapping[str, float]) -> np.ndarray:
    best_scores = np.zeros(len(words))
    lengths = _to_numpy(pc.utf8_length(words))
    for length in {len(stem) for stem in stems}:
        scores = _lookup_scores(pc.utf8_slice_codeunits(words, 0, length), stems)
        best_scores = np.maximum(best_scores, scores * (lengths > length))
    return best_scores


def _lookup_scores(keys: pa.Array, scores: Mapping[str, float]) -> np.ndarray:
    indices = pc.index_in(keys, pa.array(list(scores), keys.type)).fill_null(
        len(scores)
    )
    return np.array([*scores.values(), 0.0])[_to_numpy(indices)]


def _is_in(keys: pa.Array, value_set: tuple[str, ...]) -> np.ndarray:
    return _to_numpy(pc.is_in(keys, pa.array(value_set, keys.type)))


def _to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
