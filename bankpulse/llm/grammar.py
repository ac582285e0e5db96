"""Probabilistic automata inferred from example strings by state merging."""

from __future__ import annotations

from collections.abc import Iterable
from math import log, log2, sqrt

#: Bits that a symbol costs where the automaton has no transition for it.
UNSEEN_BITS = 12.0


class Grammar:
    """A deterministic automaton with transition frequencies.

    The examples form a prefix tree. In breadth-first order each state is merged into the first
    accepted state whose continuations it can't be told from (frequencies within the Hoeffding
    bound, recursively), and accepted as a new one if there is none.
    """

    def __init__(self, examples: Iterable[str], alpha: float = 0.05):
        self.visits, self.ends, self.next = [0], [0], [{}]
        for text in examples:
            at = 0
            self.visits[0] += 1
            for symbol in text:
                edge = self.next[at].get(symbol)
                if edge is None:
                    edge = self.next[at][symbol] = [len(self.next), 0]
                    self.visits.append(0)
                    self.ends.append(0)
                    self.next.append({})
                edge[1] += 1
                at = edge[0]
                self.visits[at] += 1
            self.ends[at] += 1
        self._slack = sqrt(0.5 * log(2 / alpha))
        self._merge_states()

    def _merge_states(self) -> None:
        accepted, border = [0], [(0, s) for s in sorted(self.next[0])]
        while border:
            parent, symbol = border.pop(0)
            state = self.next[parent][symbol][0]
            if state in accepted:
                continue
            twin = next((a for a in accepted if self._alike(a, state)), None)
            if twin is None:
                accepted.append(state)
                border += [(state, s) for s in sorted(self.next[state])]
                continue
            self.next[parent][symbol][0] = twin
            self._fold(twin, state)
            border = [(a, s) for a in accepted for s in sorted(self.next[a]) if self.next[a][s][0] not in accepted]

    def _differ(self, part: int, whole: int, other: int, other_whole: int) -> bool:
        return abs(part / whole - other / other_whole) > self._slack * (1 / sqrt(whole) + 1 / sqrt(other_whole))

    def _alike(self, one: int, two: int) -> bool:
        todo = [(one, two)]
        while todo:
            a, b = todo.pop()
            n, m = self.visits[a], self.visits[b]
            if self._differ(self.ends[a], n, self.ends[b], m):
                return False
            for symbol in self.next[a].keys() | self.next[b].keys():
                x, y = self.next[a].get(symbol), self.next[b].get(symbol)
                if self._differ(x[1] if x else 0, n, y[1] if y else 0, m):
                    return False
                if x and y:
                    todo.append((x[0], y[0]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        todo = [(into, tree)]
        while todo:
            a, b = todo.pop()
            self.visits[a] += self.visits[b]
            self.ends[a] += self.ends[b]
            for symbol, (child, times) in self.next[b].items():
                edge = self.next[a].get(symbol)
                if edge is None:
                    self.next[a][symbol] = [child, times]
                else:
                    edge[1] += times
                    todo.append((edge[0], child))

    def bits(self, text: str) -> float:
        """What the string costs, from its first symbol to its end; less is likelier."""
        at, total = 0, 0.0
        for k, symbol in enumerate(text):
            edge = self.next[at].get(symbol)
            if edge is None:
                return total + UNSEEN_BITS * (len(text) - k)
            total -= log2(edge[1] / self.visits[at])
            at = edge[0]
        return total - log2(max(self.ends[at], 0.5) / self.visits[at])
