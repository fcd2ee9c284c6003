"""Lexicon and regex labelling functions (voters) for toxicity. Individual voters may be noisy."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from careloom.llm.blocks import NON_PUNCTUATION_MASK, TokenizedTexts, segment_ids

# Common abusive terms, in lower case.
LEXICONS = {
    "insults": "idiot idiots moron morons imbecile cretin fool jerk loser losers dumbass".split(),
    "contempt": "stupid dumb pathetic worthless useless disgusting vile ugly brainless".split(),
    "dehumanising": "scum trash garbage filth vermin parasite parasites subhuman".split(),
    "profanity": "fuck fucking shit bullshit bitch bastard asshole crap".split(),
    "violence": "kill murder strangle stab lynch exterminate".split(),
    "german": "arschloch dummkopf vollidiot abschaum mistkerl scheiße versager".split(),
    "french": "connard connasse salaud abruti crétin imbécile ordure merde".split(),
    "spanish": "idiota imbécil estúpido gilipollas cabrón pendejo escoria mierda".split(),
}

# RE2 syntax, matched case-insensitively.
PATTERNS = {
    "name_calling": r"\byou(?:'re| are)? (?:such )?(?:an? )?(?:idiot|moron|fool|loser|stupid|dumb)",
    "threat": r"\bi(?:'ll| will|'m going to) (?:kill|hurt|find|destroy) you\b",
    "dismissal": r"\b(?:shut up|go to hell|drop dead|kill yourself|nobody likes you)\b",
    "masked_profanity": r"\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[*$]{2}hole)",
}

# Minimum lexicon hit count and density for the "barrage" voter: a few hits in a long text miss it.
BARRAGE_WORDS = 2
BARRAGE_SHARE = 0.005


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase tokens of Unicode letters, marks and digits."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return TokenizedTexts(normalised, NON_PUNCTUATION_MASK)


@dataclass(frozen=True)
class TextMatches:
    """Lexicon hits as (`text`, `term`) index pairs, and pattern matches, for a batch of texts."""

    text: np.ndarray
    term: np.ndarray
    n_words: np.ndarray
    matches: np.ndarray

    @property
    def n_hits(self) -> np.ndarray:
        return np.bincount(self.text, minlength=len(self.n_words))


@dataclass(frozen=True)
class Voters:
    """Labelling functions that fire when a text contains a lexicon term or a pattern match."""

    lexicons: Mapping[str, Sequence[str]] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns, "barrage"]

    @cached_property
    def terms(self) -> list[str]:
        return sorted({term for lexicon in self.lexicons.values() for term in lexicon})

    def with_lexicons(self, extra_lexicons: Mapping[str, Sequence[str]]) -> "Voters":
        return Voters({**self.lexicons, **extra_lexicons}, self.patterns)

    def evidence(self, texts: pa.Array) -> TextMatches:
        words = tokenize_words(texts)
        term_indices = pc.index_in(
            words.strings(), pa.array(self.terms, pa.large_string())
        )
        term_indices = term_indices.fill_null(-1).to_numpy()
        matches = np.zeros((len(texts), len(self.patterns)), bool)
        for column, pattern in enumerate(self.patterns.values()):
            matches[:, column] = pc.match_substring_regex(
                texts, pattern, ignore_case=True
            )
        is_hit = term_indices >= 0
        n_words = np.diff(words.offsets)
        return TextMatches(
            segment_ids(words.offsets)[is_hit], term_indices[is_hit], n_words, matches
        )

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return a binary vote matrix with one row per text and one column per voter in `names`."""
        hits = self.evidence(texts)
        lexicon_votes = np.zeros((len(texts), len(self.lexicons)), bool)
        for column, term_mask in enumerate(self._members):
            lexicon_votes[hits.text[term_mask[hits.term]], column] = True
        density_votes = hits.n_hits >= np.maximum(
            BARRAGE_WORDS, BARRAGE_SHARE * hits.n_words
        )
        return np.column_stack([lexicon_votes, hits.matches, density_votes]).astype(
            np.int8
        )

    @cached_property
    def _members(self) -> list[np.ndarray]:
        lexicons = map(set, self.lexicons.values())
        return [
            np.array([term in lexicon for term in self.terms], bool)
            for lexicon in lexicons
        ]
