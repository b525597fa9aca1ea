"""Extract candidate PII mentions from a text as CRF nodes, features and edges.

A token becomes a node if it matches a pattern, follows a cue word, looks like an API key, or is
similar to such a token anywhere in the same text. All other tokens are treated as non-PII, which
keeps the graph small even for long texts.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

from cardhouse.llm.pii.crf import CHAIN, SKIP
from cardhouse.llm.pii.patterns import Span, find_base_spans, digits

# Cue words that precede a person's name or a credential, and prefixes of well-known API keys.
TITLES = frozenset(
    "mr mrs ms dr prof herr frau monsieur madame mme señor señora".split()
)
NAME_CUES = TITLES | frozenset(
    "dear hello contact regards sincerely signed author name".split()
)
SECRET_CUES = frozenset(
    "password passwd pwd passphrase secret token key apikey api_key access_key bearer".split()
)
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "sk-", "sk_", "xox")

CUES = NAME_CUES | SECRET_CUES
# RE2 pattern that matches every text with at least one node. Must be applied case-insensitively.
CANDIDATE_PREFILTER_PATTERN = rf"[0-9@]|\b({'|'.join(sorted(CUES))})\b"
TOKEN_PATTERN = re.compile(r"""\w(?:[^\s=:"',;()\[\]<>{}]*\w)?""")
MAILBOX_PART_PATTERN = re.compile(r"[a-z]{3,}")
DIGIT_PATTERN = re.compile(r"[0-9]")
MAX_NAME_WORDS = 3
OPAQUE_TOKEN_CHARS = 16
SUFFIX_DIGITS = 4


@dataclass(frozen=True)
class Mentions:
    """Graph nodes in text order. A span's kind is its pattern type, or empty if the model must predict it."""

    spans: list[Span]
    features: list[list[str]]
    edges: list[tuple[int, int, int]]


def find_mentions(text: str) -> Mentions:
    return _TokenizedText(text, find_base_spans(text)).mentions()


class _TokenizedText:
    """A text split into tokens, addressed by index. Each base pattern match is a single token."""

    def __init__(self, text: str, base_spans: list[Span]):
        self.text, self.spans, position = text, [], 0
        for match in [
            *sorted(base_spans, key=lambda span: span.start),
            Span("", len(text), len(text)),
        ]:
            self.spans += [
                ("", *token.span())
                for token in TOKEN_PATTERN.finditer(text, position, match.start)
            ]
            self.spans.append(match)
            position = max(position, match.end)
        # The last token is an empty sentinel, so indexing one before or after any real token is safe.
        self.words = [text[start:end] for _, start, end in self.spans]
        self.folded = [word.lower() for word in self.words]
        self.spellings = set(self.words)

    def mentions(self) -> Mentions:
        seeds = sorted(set(self._seeds()))
        first_seed = {
            key: token for token in reversed(seeds) for key in self._keys(token)
        }
        tokens_by_key = defaultdict(list)
        for token, word in enumerate(self.folded[:-1]):
            if word in first_seed or word[-1].isdigit() or self.spans[token][0]:
                for key in first_seed.keys() & self._keys(token):
                    tokens_by_key[key].append(token)
        linked = {token for tokens in tokens_by_key.values() for token in tokens}
        tokens = sorted(
            {
                *seeds,
                *linked,
                *(token + 1 for token in linked if self._continues_name(token + 1)),
            }
        )
        edges = {
            (token - 1, token, CHAIN)
            for prev, token in zip(tokens, tokens[1:])
            if self._follows(prev, token)
        }
        # Link each mention to the previous one and to the first seed. This creates cycles but avoids all-pairs edges.
        for key, group in tokens_by_key.items():
            rest = [token for token in group if token != first_seed[key]]
            edges |= {(first_seed[key], token, SKIP) for token in rest}
            edges |= {(prev, token, SKIP) for prev, token in zip(rest, rest[1:])}
        node_index = {token: index for index, token in enumerate(tokens)}
        return Mentions(
            [Span(*self.spans[token]) for token in tokens],
            [self._features(token) for token in tokens],
            sorted(
                (node_index[source], node_index[target], kind)
                for source, target, kind in edges
            ),
        )

    def _seeds(self) -> Iterator[int]:
        sentinel = len(self.words) - 1
        for token, word in enumerate(self.folded):
            if self.spans[token][0] or (
                len(word) >= OPAQUE_TOKEN_CHARS and _word_shape(word) == "opaque"
            ):
                yield token
            elif (
                word in CUES
                and (candidate := token + 1 + (self.folded[token + 1] == "is"))
                < sentinel
            ):
                if word in SECRET_CUES and not (
                    self.words[candidate].isalpha() and self._gap(candidate) == " "
                ):
                    yield candidate
                elif (
                    word in NAME_CUES and _word_shape(self.words[candidate]) == "title"
                ):
                    yield from self._name_from(candidate)

    def _name_from(self, start: int) -> Iterator[int]:
        for token in range(start, start + MAX_NAME_WORDS):
            if token > start and not self._continues_name(token):
                return
            yield token

    def _keys(self, token: int) -> list[str]:
        """Return the keys that link similar tokens: lowercase form, email local-part words, or trailing digits."""
        kind = self.spans[token][0]
        word = self.folded[token]
        if kind == "email":
            return MAILBOX_PART_PATTERN.findall(word.partition("@")[0])
        if kind in ("card", "phone") or (not kind and _word_shape(word) == "digits"):
            return [digits(word)[-SUFFIX_DIGITS:]]
        return [] if kind else [word]

    def _gap(self, token: int) -> str:
        return (
            self.text[self.spans[token - 1][2] : self.spans[token][1]]
            if token
            else "\n"
        )

    def _follows(self, prev: int, token: int) -> bool:
        return token == prev + 1 and self._gap(token) == " "

    def _continues_name(self, token: int) -> bool:
        return (
            self._gap(token) == " "
            and _word_shape(self.words[token - 1])
            == _word_shape(self.words[token])
            == "title"
        )

    def _features(self, token: int) -> list[str]:
        word = self.words[token]
        gap = self._gap(token)
        shape = _word_shape(self.words[token])
        cue = self.folded[token - 1 - (self.folded[token - 1] == "is")]
        indicators = {
            "any": True,
            "after a title": cue in TITLES,
            "after a name cue": cue in NAME_CUES,
            "after a secret cue": cue in SECRET_CUES,
            "assigned": "=" in gap or ":" in gap,
            "starts a sentence": cue not in TITLES
            and any(char in gap for char in ".!?\n"),
            "also in lower case": word != self.folded[token]
            and self.folded[token] in self.spellings,
            "starts like a key": word.startswith(KEY_PREFIXES),
        }
        return [
            feature
            for name, active in indicators.items()
            if active
            for feature in (name, f"{name}, {shape}")
        ]


def _word_shape(word: str) -> str:
    if DIGIT_PATTERN.search(word):
        return (
            "digits"
            if not any(map(str.isalpha, word))
            else "opaque" if len(word) >= OPAQUE_TOKEN_CHARS else "mixed"
        )
    return "upper" if word.isupper() else "title" if word[:1].isupper() else "lower"
