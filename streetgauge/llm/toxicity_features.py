"""Dense feature extraction for the toxicity classifier."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase, punctuation

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from streetgauge.llm.udfs import text_udf

# Common English insults and obscenities. Other abusive terms are learned from the corpus labels.
INSULTS = tuple(
    "asshole bastard bitch clown cretin disgusting dumb dumbass fool freak fuck fucking idiot idiots imbecile jerk "
    "loser losers moron morons pathetic scum scumbag shit stupid trash ugly useless vermin worthless".split()
)

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself yourselves u ur du dich dir dein deine euch tu toi ton ta tes vous votre "
    "tú te ti tus usted ustedes vosotros".split()
)

FEATURES = (
    "lexicon_hits",
    "distinct_lexicon_words",
    "lexicon_density",
    "given_lexicon_density",
    "learned_lexicon_density",
    "second_person_proximity",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_rate",
    "look_alike_rate",
    "broken_word_rate",
)

# Digits and symbols substituted for letters, as in "id10t".
_LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")
_LEETSPEAK_RUN = re.compile(r"[013457@$][013457@$]{0,2}(?=[a-z])")
# Words with masked, separated or repeated letters, as in "id*ot", "i.d.i.o.t" and "idiooot".
_OBFUSCATED_WORD = "|".join(
    [
        r"[a-z][*#!]+[a-z]",
        r"(?:[a-z][._-]){3,}[a-z]",
        *[f"{c}{{3,}}" for c in ascii_lowercase],
    ]
)

_NON_ASCII_SYMBOLS = r"[^\x00-\x7F\pL\pN\pM]"
_SYMBOLS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_COUNTED_BYTES = (ascii_uppercase.encode(), b"!?", punctuation.encode())
_PROXIMITY_WINDOW_CHARS = 80
_TEXTS_PER_BATCH = 500


def normalize_text(text: Column) -> Column:
    """Normalize text for lexicon matching: lowercase it, decode leetspeak and replace symbols with spaces."""

    @text_udf("string")
    def normalize_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [normalized for normalized, *_ in _deobfuscate(texts)], pa.string()
        )

    return normalize_batch(text)


def extract_features(
    text: Column,
    given_lexicon: Sequence[str],
    lexicons: Sequence[Sequence[str]],
    lexicon_index: Column,
) -> Column:
    """Compute ``FEATURES`` for each text using ``given_lexicon`` and the learned lexicon at ``lexicon_index``.

    A learned term matches a word prefix, or a whole word if the term ends in a space.
    """

    @text_udf("array<double>")
    def featurize_batch(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        matchers = [_build_matcher(given_lexicon, lexicon) for lexicon in lexicons]
        rows = []
        for original, (normalized, leet_count, obfuscated_count), index in zip(
            texts, _deobfuscate(texts), lexicon_indices, strict=True
        ):
            data, word_count = original.as_buffer().to_pybytes(), max(
                1, len(normalized.split())
            )
            byte_rates = [
                (len(data) - len(data.translate(None, byte_set))) / max(1, len(data))
                for byte_set in _COUNTED_BYTES
            ]
            lexical_features = _lexical_features(
                normalized, word_count, matchers[index.as_py()]
            )
            rows.append(
                [
                    *lexical_features,
                    *byte_rates,
                    leet_count / word_count,
                    obfuscated_count / word_count,
                ]
            )
        return pa.array(rows, pa.list_(pa.float64()))

    return featurize_batch(text, lexicon_index)


def _deobfuscate(texts: pa.Array) -> Iterator[tuple[str, int, int]]:
    """Yield each normalized text with its counts of leetspeak runs and obfuscated words."""
    for start in range(0, len(texts), _TEXTS_PER_BATCH):
        lowercased = pc.utf8_lower(texts.slice(start, _TEXTS_PER_BATCH))
        obfuscated_counts = pc.count_substring_regex(
            lowercased, _OBFUSCATED_WORD
        ).to_pylist()
        cleaned_texts = pc.replace_substring_regex(
            lowercased, _NON_ASCII_SYMBOLS, " "
        ).to_pylist()
        for text, obfuscated_count in zip(
            cleaned_texts, obfuscated_counts, strict=True
        ):
            decoded, leet_count = _LEETSPEAK_RUN.subn(
                lambda match: match[0].translate(_LEETSPEAK_TABLE), f" {text} "
            )
            yield decoded.encode().translate(
                _SYMBOLS_TO_SPACES
            ).decode(), leet_count, obfuscated_count


def _build_matcher(
    given_lexicon: Sequence[str], learned_lexicon: Sequence[str]
) -> ahocorasick.Automaton:
    matcher = ahocorasick.Automaton()
    for term in learned_lexicon:
        matcher.add_word(f" {term}", (len(term), False))
    for word in given_lexicon:
        matcher.add_word(f" {word} ", (len(word) + 1, True))
    matcher.make_automaton()
    return matcher


def _lexical_features(
    text: str, word_count: int, matcher: ahocorasick.Automaton
) -> list[float]:
    starts, given_starts = set(), set()
    for end_index, (length, is_given) in matcher.iter(text) if len(matcher) else ():
        starts.add(end_index - length + 1)
        if is_given:
            given_starts.add(end_index - length + 1)
    distinct_words = {text[start : text.index(" ", start)] for start in starts}
    proximity = max(
        (_second_person_proximity(text, start) for start in starts), default=0.0
    )
    return [
        len(starts),
        len(distinct_words),
        len(starts) / word_count,
        len(given_starts) / word_count,
        len(starts - given_starts) / word_count,
        proximity,
    ]


def _second_person_proximity(text: str, start: int) -> float:
    """Return the inverse distance in words to the nearest second-person pronoun, or 0 if none is in the window."""
    before = (
        text[max(0, start - _PROXIMITY_WINDOW_CHARS) : start]
        .partition(" ")[2]
        .split()[::-1]
    )
    after = text[start : start + _PROXIMITY_WINDOW_CHARS].rpartition(" ")[0].split()[1:]
    distances = [
        distance
        for side in (before, after)
        for distance, word in enumerate(side, 1)
        if word in SECOND_PERSON
    ]
    return 1 / min(distances) if distances else 0.0
