"""Lexicon and regex labelling functions for toxicity: cheap, noisy and correlated heuristics."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seqloom.llm.words import NON_ALPHANUMERIC, Words

Cues = Mapping[str, np.ndarray]

# A lexicon entry ending in this wildcard is a stem (word prefix) of one of these lengths.
STEM_MARK, STEM_LENGTHS = "*", (3, 4, 5, 6, 7)

# English abusive terms, plus polite terms that count as evidence against toxicity.
LEXICONS = {
    "insults": (
        "bastard clown coward creep cretin dumbass fool idiot idiots imbecile jerk loser "
        "losers moron morons scumbag"
    ).split(),
    "contempt": (
        "brainless disgusting dumb filth garbage hateful idiotic pathetic repulsive scum stupid "
        "trash ugly useless vermin vile worthless"
    ).split(),
    "profanity": "asshole bitch* bullshit crap damn fuck* piss* shit*".split(),
    "courtesy": "appreciate grateful kindly please regards sorry thank thanks welcome".split(),
}

# Phrase patterns, matched as case-insensitive regular expressions.
PATTERNS = {
    "name_calling": r"\byou(?: are|'re)? (?:such )?(?:an? )?(?:idiot|moron|loser|fool|stupid)",
    "threat": r"\b(?:i will|i'll|gonna|going to) (?:kill|hurt|beat|destroy) you",
    "dismissal": r"\b(?:shut up|go to hell|get lost|drop dead|kill yourself|nobody likes you)",
    "masked_swearing": r"\b(?:f[*#@]{1,3}c?k|sh[*#@!]t|b[*#@!]tch|a[*$]{2}hole)",
    "shouting": r"[!?]{3,}",
    "legal_notice": r"\b(?:licensed under|all rights reserved)",
}

# Lexicons mined from labelled documents.
LEARNED_LEXICONS = ("learned_words", "learned_stems", "suspect_words")
ABUSIVE_LEXICONS = (
    "insults",
    "contempt",
    "profanity",
    "learned_words",
    "learned_stems",
)


class LabellingFunction(NamedTuple):
    """A rule that votes for the label in ``toxic`` when ``fires`` is true, or else abstains."""

    name: str
    toxic: bool
    fires: Callable[[Cues], np.ndarray]


def is_dense(hit_counts: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Return whether each text has at least two hits and at least one hit per 200 words."""
    return (hit_counts >= 2) & (200 * hit_counts >= word_counts)


def _make_presence_lf(cue: str, toxic: bool = True) -> LabellingFunction:
    return LabellingFunction(cue, toxic, lambda cues: cues[cue] > 0)


def _make_density_lf(cue: str) -> LabellingFunction:
    return LabellingFunction(cue, True, lambda cues: is_dense(cues[cue], cues["words"]))


LABELLING_FUNCTIONS = (
    *map(_make_presence_lf, ("insults", "contempt", "profanity", "learned_words")),
    *map(
        _make_presence_lf,
        ("name_calling", "threat", "dismissal", "masked_swearing", "shouting"),
    ),
    *map(_make_density_lf, ("learned_stems", "suspect_words", "abuse")),
    _make_presence_lf("courtesy", toxic=False),
    _make_presence_lf("legal_notice", toxic=False),
    LabellingFunction("no_abuse", False, lambda cues: cues["abuse"] == 0),
    LabellingFunction(
        "little_abuse", False, lambda cues: cues["abuse"] <= 0.003 * cues["words"]
    ),
)


def tokenize_words(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(texts), NON_ALPHANUMERIC)


def extract_stems(vocabulary: pa.Array, length: int) -> pa.Array:
    """Return each word's stem as a lexicon entry, or null for words not longer than ``length``."""
    prefixes = pc.utf8_slice_codeunits(vocabulary, 0, length)
    stems = pc.binary_join_element_wise(prefixes, STEM_MARK, "")
    return pc.if_else(pc.greater(pc.utf8_length(vocabulary), length), stems, None)


def count_cues(
    texts: pa.Array, words: Words, lexicons: Mapping[str, Sequence[str]]
) -> Cues:
    """Count the hits for each lexicon and pattern in each text.

    The result also includes ``words`` (the word count) and ``abuse`` (hits in any abusive lexicon).
    """
    vocab_masks = {
        name: _is_in_lexicon(words.vocabulary, entries)
        for name, entries in lexicons.items()
    }
    vocab_masks["abuse"] = np.any(
        [vocab_masks[name] for name in ABUSIVE_LEXICONS], axis=0
    )
    hit_indices = np.flatnonzero(
        np.any(list(vocab_masks.values()), axis=0)[words.numbers]
    )
    rows = np.searchsorted(words.offsets, hit_indices, "right") - 1
    word_ids = words.numbers[hit_indices]
    cues = {
        name: np.bincount(rows, mask[word_ids], len(texts))
        for name, mask in vocab_masks.items()
    }

    # Prefilter with one combined regex so that only a few texts are scanned per pattern.
    combined_pattern = "|".join(PATTERNS.values())
    has_match = np.asarray(
        pc.match_substring_regex(texts, combined_pattern, ignore_case=True)
    )
    matched_texts = texts.filter(has_match)
    for name, pattern in PATTERNS.items():
        cues[name] = np.zeros(len(texts))
        cues[name][has_match] = pc.count_substring_regex(
            matched_texts, pattern, ignore_case=True
        )
    return cues | {"words": np.diff(words.offsets)}


def compute_vote_masks(cues: Cues) -> np.ndarray:
    """Return one bitmask per text, with bit ``i`` set if ``LABELLING_FUNCTIONS[i]`` fires."""
    return sum(
        lf.fires(cues).astype(np.int64) << bit
        for bit, lf in enumerate(LABELLING_FUNCTIONS)
    )


def unpack_vote_masks(vote_masks: np.ndarray) -> np.ndarray:
    """Unpack vote masks into a binary matrix with one column per labelling function."""
    return vote_masks[:, None] >> np.arange(len(LABELLING_FUNCTIONS)) & 1


def _is_in_lexicon(vocabulary: pa.Array, entries: Sequence[str]) -> np.ndarray:
    mask = pc.is_in(vocabulary, pa.array(entries, pa.string()))
    if stems := [
        entry.removesuffix(STEM_MARK) for entry in entries if entry.endswith(STEM_MARK)
    ]:
        mask = pc.or_(
            mask, pc.match_substring_regex(vocabulary, f"^(?:{'|'.join(stems)})")
        )
    return np.asarray(mask)
