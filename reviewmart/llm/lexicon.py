"""Fuzzy-match words against a lexicon to catch misspellings.

A Levenshtein automaton is intersected with the lexicon's trie: each state is the set of trie nodes
reachable from the input so far, each with its minimum edit distance. States and transitions are
built lazily and cached, so matching costs one lookup per character, and most words exit the trie
after a few characters.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field

# Characters substituted for letters to evade filters. These substitutions do not count as edits.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

_MAX_STATES = 200_000


def max_edit_distance(term: str) -> int:
    """Return the edit distance allowed for a term: 0 for short terms, to avoid false positives."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


@dataclass(frozen=True)
class Lexicon:
    """Offensive vocabulary, in lowercase.

    Attributes:
        terms: Whole words, matched within ``max_edit_distance``.
        stems: Word prefixes, matched without edits.
        harmless: Allowlist of words that never match, regardless of edit distance.
    """

    terms: frozenset[str] = frozenset()
    stems: frozenset[str] = frozenset()
    harmless: frozenset[str] = frozenset()


@dataclass(eq=False, slots=True)
class _Node:
    """A trie node. ``budget`` is the maximum edit distance allowed by any term in its subtree."""

    children: dict[str, "_Node"] = field(default_factory=dict)
    budget: int = 0
    term: str | None = None
    stem: str | None = None


@dataclass(eq=False, slots=True)
class _State:
    """An automaton state.

    ``match`` applies if the word ends here, or for any suffix if ``nodes`` is empty.
    """

    nodes: dict[_Node, int]
    match: tuple[int, str] | None
    transitions: dict[str, "_State"] = field(default_factory=dict)


class LexiconMatcher:
    """A lazily built Levenshtein automaton for one lexicon."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._harmless = lexicon.harmless
        self._root = _Node()
        for term in lexicon.terms:
            self._insert(term, max_edit_distance(term)).term = term
        for stem in lexicon.stems:
            self._insert(stem, 0).stem = stem
        self._forget_states()

    def match(self, word: str) -> tuple[int, str] | None:
        """Return the closest match as (edit distance, entry), or None. Ties break alphabetically."""
        state = self._start
        for char in word:
            state = state.transitions.get(char) or self._add_transition(state, char)
            if not state.nodes:
                break
        return None if state.match is None or word in self._harmless else state.match

    def _insert(self, entry: str, max_edits: int) -> _Node:
        node = self._root
        node.budget = max(node.budget, max_edits)
        for char in entry:
            node = node.children.setdefault(char, _Node())
            node.budget = max(node.budget, max_edits)
        return node

    def _forget_states(self) -> None:
        self._states: dict[frozenset, _State] = {}
        self._start = self._state([(self._root, 0)])

    def _add_transition(self, state: _State, char: str) -> _State:
        if len(self._states) > _MAX_STATES:
            self._forget_states()
        char_variants = (char, LEETSPEAK_MAP.get(char))
        insertions = [(node, edits + 1) for node, edits in state.nodes.items()]
        matches_and_substitutions = [
            (child, edits + (expected not in char_variants))
            for node, edits in state.nodes.items()
            for expected, child in node.children.items()
        ]
        state.transitions[char] = self._state(insertions + matches_and_substitutions)
        return state.transitions[char]

    def _state(self, reached_nodes: Iterable[tuple[_Node, int]]) -> _State:
        """Add the nodes reachable by deletions, then get or create the state for that node set."""
        nodes, stack = {}, list(reached_nodes)
        while stack:
            node, edits = stack.pop()
            if edits < nodes.get(node, node.budget + 1):
                nodes[node] = edits
                stack += [(child, edits + 1) for child in node.children.values()]
        key = frozenset(nodes.items())
        if key not in self._states:
            stem_matches = [
                (0, node.stem)
                for node, edits in nodes.items()
                if node.stem and not edits
            ]
            term_matches = [
                (edits, node.term)
                for node, edits in nodes.items()
                if node.term and edits <= max_edit_distance(node.term)
            ]
            self._states[key] = _State(
                {} if stem_matches else nodes,
                min(stem_matches or term_matches, default=None),
            )
        return self._states[key]
