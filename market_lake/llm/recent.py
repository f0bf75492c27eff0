"""Memory of what a worker process has learnt."""

from collections.abc import Callable, Iterable


class Recent(dict):
    """Results by key, in two generations.

    When the newer generation is full it becomes the older one, and what was
    older and never asked for again is forgotten. So the memory is bounded and
    frequent keys stay. A missing key is learnt when it is looked up, or ahead
    by asking for the ``unknown`` ones.
    """

    def __init__(self, limit: int, learn: Callable | None = None):
        super().__init__()
        self.limit, self.learn = limit, learn
        self.older: dict = {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.learn(key)
        self[key] = value
        return value

    def tidy(self) -> None:
        """Start a new generation if this one is full."""
        if len(self) > self.limit:
            self.older = dict(self)
            self.clear()

    def unknown(self, keys: Iterable) -> list:
        """The keys that are still to be learnt. All others are kept until the next call."""
        self.tidy()
        keys = set(keys).difference(self)
        again = keys & self.older.keys()
        self.update({k: self.older[k] for k in again})
        return list(keys - again)
