"""A Levenshtein automaton intersected with a lexicon trie.

The automaton accepts the words within one edit of a lexicon term.  It is
compiled to one transition table, which all words of many texts walk through
side by side.
"""

from __future__ import annotations

import numpy as np

DEAD = 0
CODE_POINTS = 0x110000
TYPO_LETTERS = 5  # shorter terms match exactly: an edit makes too many ordinary words of them


class TypoAutomaton:
    """Matches words against ``terms``."""

    def __init__(self, terms: list[str]):
        trie: list[dict[str, int]] = [{}]
        term_end = {}
        for word in terms:
            node = 0
            for letter in word:
                if letter not in trie[node]:
                    trie[node][letter] = len(trie)
                    trie.append({})
                node = trie[node][letter]
            term_end[node] = len(word)
        letters = sorted({c for node in trie for c in node})
        self.letter_class = np.zeros(CODE_POINTS, np.int16)  # 0 for letters that no term has
        for i, c in enumerate(letters):
            self.letter_class[ord(c)] = i + 1

        def closed(places):  # leaving out a letter of the term
            more = {(child, 1) for node, edits in places if edits == 0 for child in trie[node].values()}
            return frozenset(places | more)

        def step(places, letter):
            out = set()
            for node, edits in places:
                if letter in trie[node]:
                    out.add((trie[node][letter], edits))
                if edits == 0:
                    out.add((node, 1))
                    out.update((child, 1) for child in trie[node].values())
            return closed(out)

        states = {frozenset(): DEAD, closed({(0, 0)}): 1}
        rows, kinds, open_ = [[DEAD] * (len(letters) + 1)], [0], [closed({(0, 0)})]
        while open_:
            here = open_.pop(0)
            row = []
            for letter in [None, *letters]:
                there = step(here, letter)
                if there not in states:
                    states[there] = len(states)
                    open_.append(there)
                row.append(states[there])
            rows.append(row)
            exact = any(e == 0 and n in term_end for n, e in here)
            near = any(n in term_end and term_end[n] >= TYPO_LETTERS for n, e in here)
            kinds.append(2 if exact else int(near))
        self.table = np.array(rows, np.int32)
        self.kinds = np.array(kinds, np.int8)

    def match(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each word ``codes[start:end]``: 2 if it is in the lexicon, 1 if an edit away, else 0."""
        found = np.zeros(len(starts), np.int8)
        classes = self.letter_class[codes]
        words, at, state = np.arange(len(starts)), starts.copy(), np.ones(len(starts), np.int32)
        while len(words):
            state = self.table[state, classes[at]]
            at += 1
            over = at == ends[words]
            found[words[over]] = self.kinds[state[over]]
            on = ~over & (state != DEAD)
            words, at, state = words[on], at[on], state[on]
        return found
