"""A bounded memory of computed values for workers that see the same keys again and again."""

from __future__ import annotations

from collections.abc import Callable


class Remembered:
    """Keeps computed values while they are in use.

    When ``most`` values are held, they become the old ones.  An old value that is asked for
    again is new; the others go when the new ones reach ``most``.  So rare keys pass through without
    pushing out frequent ones.  Keys longer than ``longest`` are not kept.
    """

    def __init__(self, most: int, longest: int):
        self.most, self.longest = most, longest
        self.new, self.old = {}, {}

    def values(self, keys: set, compute: Callable[[list], dict]) -> dict:
        """The values of some keys; those not known are computed together."""
        known = {key: self.new[key] for key in keys & self.new.keys()}
        found = {key: self.old[key] for key in (keys & self.old.keys()) - known.keys()}
        found |= compute([key for key in keys if key not in known and key not in found])
        for key, value in found.items():
            if len(key) <= self.longest:
                if len(self.new) >= self.most:
                    self.new, self.old = {}, self.new
                self.new[key] = value
        return known | found
