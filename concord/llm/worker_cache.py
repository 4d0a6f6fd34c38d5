"""What a Python worker keeps of words it has seen, within a number of bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable


class RecentWords(dict):
    """Values of words, in two generations.

    When the newer one is full it becomes the older one, whose words are dropped
    unless they have been asked for since. So frequent words stay.
    """

    def __init__(self, most_bytes: int, size: Callable):
        super().__init__()
        self.most_bytes, self.size = most_bytes, size
        self.older: dict = {}
        self.held = 0

    def learn(self, words: Iterable, make: Callable[[list], Iterable]) -> None:
        """Have the values of ``words``, by ``make(new words)`` where they are not known.

        ``make`` may reorder the list it gets, and returns the values in that order.
        """
        missing = set(words).difference(self)
        if self.held > self.most_bytes:
            self.older = dict(self)
            self.clear()
            self.held = 0
            missing = set(words)
        new = [word for word in missing if word not in self.older]
        found = {word: self.older[word] for word in missing if word in self.older}
        if new:
            found.update(zip(new, make(new), strict=True))
        self.held += sum(map(self.size, found.items()))
        self.update(found)
