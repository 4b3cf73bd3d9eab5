"""Dense tone features for text: lexicon densities, second-person address, all-caps words and obfuscation."""

import re
from string import ascii_lowercase, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlog.llm.words import TokenizedTexts, split_words

# Common abusive terms in English. Terms from other languages and communities are learned from labels.
SEED_LEXICONS = {
    "insult": (
        "clown coward creep cretin disgusting dumb fool freak idiot idiots imbecile jerk liar loser losers "
        "moron morons pathetic scum stupid trash ugly useless vile worthless"
    ).split(),
    "profanity": "arse ass asshole bastard bitch bullshit crap damn dick fuck fucking piss prick shit".split(),
    "threat": "choke destroy die hurt kill murder punch shoot stab strangle".split(),
}
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself you're u du dich dir dein deine euch tu toi vous votre tú usted ustedes vosotros"
).split()

FEATURES = (
    "log_words",
    *(f"{name}_density" for name in SEED_LEXICONS),
    "learned_density",
    "sure_density",
    "log_hits",
    "top_strength",
    "second_person_rate",
    "aimed_density",
    "capitals_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "disguised_hit_density",
)

_STEM_LENGTHS = range(3, 9)
_PROXIMITY_WINDOW_WORDS = 5
# The log-odds corresponding to a 90% probability of toxicity.
_HIGH_CONFIDENCE_LOG_ODDS = np.log(9)

_SEPARATORS = b',;:()[]{}<>"|/'
_TOKEN_TRANSLATION_TABLE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
# Map leetspeak digits and symbols back to letters, and remove filler characters between letters.
_DEOBFUSCATION_TABLE = str.maketrans("013457@$!", "oieastasi", ".-_*")
_OBFUSCATED_PATTERN = r"\pL[013457@$!.*_-]+\pL|^[013457]\pL{3}|" + "|".join(
    letter * 3 for letter in ascii_lowercase
)
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1{2,}")


class Lexicon(NamedTuple):
    """Learned ``terms`` and their toxicity log-odds, floored at zero, with one column per lexicon version."""

    terms: pa.Array
    strengths: np.ndarray


class Tokens(NamedTuple):
    """Tokenized texts, with a normalized spelling and an obfuscation flag for each vocabulary word."""

    words: TokenizedTexts
    plain: pa.Array
    disguised: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        words = split_words(texts, _TOKEN_TRANSLATION_TABLE)
        trimmed = pc.utf8_trim(
            pc.utf8_lower(words.vocabulary.cast(pa.string())), punctuation + "¡¿«»“”‘’…"
        )
        is_obfuscated = pc.match_substring_regex(trimmed, _OBFUSCATED_PATTERN)
        deobfuscated = [
            _REPEATED_CHAR_PATTERN.sub(r"\1", word.translate(_DEOBFUSCATION_TABLE))
            for word in trimmed.filter(is_obfuscated).tolist()
        ]
        normalized = pc.replace_with_mask(
            trimmed, is_obfuscated, pa.array(deobfuscated, pa.string())
        )
        return cls(words, normalized, is_obfuscated.to_numpy(zero_copy_only=False))

    def terms(self) -> list[pa.Array]:
        """Return the candidate lexicon terms for each vocabulary word: the full word and stems like ``idio*``.

        A stem is null unless the word is longer than it, so a benign word does not inherit the weight of
        toxic words that start with it.
        """
        lengths = pc.utf8_length(self.plain)

        def extract_stems(length: int) -> pa.Array:
            longer_words = pc.if_else(pc.greater(lengths, length), self.plain, None)
            return pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(longer_words, 0, length), "*", ""
            )

        return [self.plain, *map(extract_stems, _STEM_LENGTHS)]


def extract_tone_features(
    texts: pa.Array, lexicon: Lexicon, versions: np.ndarray
) -> np.ndarray:
    """Return one row of :data:`FEATURES` per text, using that text's lexicon version from ``versions``."""
    tokens = Tokens.of(texts)
    vocabulary, word_ids, text_indices, n_words = tokens.words

    def to_word_mask(vocab_mask: pa.Array) -> np.ndarray:
        return vocab_mask.to_numpy(zero_copy_only=False)[word_ids]

    def match_terms(terms: list[str]) -> np.ndarray:
        return to_word_mask(pc.is_in(tokens.plain, pa.array(terms)))

    def rate(mask: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[mask], minlength=len(texts)) / np.maximum(
            n_words, 1
        )

    weights = _compute_word_weights(tokens, lexicon)[word_ids, versions[text_indices]]
    in_lexicon = weights > 0
    is_high_confidence = weights >= _HIGH_CONFIDENCE_LOG_ODDS
    max_weights = np.zeros(len(texts))
    np.maximum.at(max_weights, text_indices[in_lexicon], weights[in_lexicon])
    seed_masks = [match_terms(terms) for terms in SEED_LEXICONS.values()]
    is_hit = np.logical_or.reduce([*seed_masks, is_high_confidence])
    is_second_person = match_terms(SECOND_PERSON_PRONOUNS)
    is_obfuscated = tokens.disguised[word_ids]
    return np.column_stack(
        [
            np.log1p(n_words),
            *map(rate, seed_masks),
            rate(in_lexicon),
            rate(is_high_confidence),
            np.log1p(rate(is_hit) * n_words),
            max_weights,
            rate(is_second_person),
            rate(is_hit & _is_near_marked(is_second_person, text_indices)),
            rate(
                to_word_mask(
                    pc.and_(
                        pc.utf8_is_upper(vocabulary),
                        pc.greater(pc.utf8_length(tokens.plain), 1),
                    )
                )
            ),
            rate(to_word_mask(pc.match_substring_regex(vocabulary, "[!?]"))),
            rate(is_obfuscated),
            rate(is_hit & is_obfuscated),
        ]
    )


def _compute_word_weights(tokens: Tokens, lexicon: Lexicon) -> np.ndarray:
    """Return the maximum weight among each vocabulary word's terms, for every lexicon version."""
    max_weights = np.zeros((len(tokens.plain), lexicon.strengths.shape[1]))
    for terms in tokens.terms():
        term_indices = pc.index_in(terms, lexicon.terms).fill_null(-1).to_numpy()
        in_lexicon = term_indices >= 0
        max_weights[in_lexicon] = np.maximum(
            max_weights[in_lexicon], lexicon.strengths[term_indices[in_lexicon]]
        )
    return max_weights


def _is_near_marked(is_marked: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words within the proximity window of a marked word in the same text."""
    marked_positions = np.flatnonzero(is_marked)
    is_near = np.zeros(len(is_marked), bool)
    for offset in range(-_PROXIMITY_WINDOW_WORDS, _PROXIMITY_WINDOW_WORDS + 1):
        neighbours = np.clip(marked_positions + offset, 0, len(is_marked) - 1)
        is_near[
            neighbours[text_indices[neighbours] == text_indices[marked_positions]]
        ] = True
    return is_near
