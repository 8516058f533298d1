"""When two tokens of a byte-pair encoding can stand side by side."""

from __future__ import annotations

from collections.abc import Callable

NEVER = float("inf")


class MergeRules:
    """Merge priorities of a byte-pair encoding, and the pair test built on them.

    ``rank(left, right)`` gives the priority of merging two neighbours (lower
    goes first, the leftmost among equals) or None where they don't merge.

    A sequence of tokens is the encoding of its text exactly when each two
    neighbours are the encoding of theirs. For two neighbours that holds unless
    some merge crosses their border before both have taken their final form.
    """

    def __init__(self, rank: Callable[[str, str], int | None]):
        self.rank = rank
        self._edges: dict[str, tuple[list, list]] = {}
        self.fits = _Fits(self)

    def edges(self, token: str) -> tuple[list, list]:
        """What stands at the left and at the right edge of ``token`` as it grows.

        Each list holds (part, time), the time being when a merge takes the part up.
        """
        found = self._edges.get(token)
        if found is None:
            parts, left, right, now = list(token), [], [], -1
            while len(parts) > 1:
                ranks = [NEVER if (r := self.rank(a, b)) is None else r
                         for a, b in zip(parts, parts[1:])]
                best = min(ranks)
                if best == NEVER:
                    break
                at, now = ranks.index(best), max(now, best)
                if at == 0:
                    left.append((parts[0], now))
                if at == len(parts) - 2:
                    right.append((parts[-1], now))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            left.append((parts[0], NEVER))
            right.append((parts[-1], NEVER))
            found = self._edges[token] = left, right
        return found

    def whole(self, token: str) -> bool:
        """Whether the encoding of the token's own text is that one token."""
        return self.edges(token)[0][-1][0] == token

    def never_crossed(self, ends: list, starts: list) -> bool:
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = ends[i], starts[j]
            crossing = self.rank(x, y)
            if crossing is not None and crossing < x_until and crossing <= y_until:
                return False
            if x_until == y_until == NEVER:
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1


class _Fits(dict):
    """(a, b): whether the encoding of the text a + b is the tokens a, b.

    An empty a asks whether b can start a text.
    """

    def __init__(self, rules: MergeRules):
        self.rules = rules

    def __missing__(self, pair: tuple[str, str]) -> bool:
        a, b = pair
        found = self.rules.whole(b) and (not a or self.rules.never_crossed(self.rules.edges(a)[1], self.rules.edges(b)[0]))
        self[pair] = found
        return found
