"""Answers that a Python process works out once and remembers."""

from __future__ import annotations

from pairprep.shipping import ship_by_value


class Remembered(dict):
    """``answer(key)`` by key; starts anew at ``limit`` keys, and works out those of long keys each time."""

    def __init__(self, answer, limit: int, longest: int = 64):
        super().__init__()
        self.answer, self.limit, self.longest = answer, limit, longest

    def __missing__(self, key):
        found = self.answer(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = found
        return found


ship_by_value(__name__)
