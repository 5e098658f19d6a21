"""A bounded memory of what was worked out lately."""

from collections.abc import Iterable
from typing import Generic, TypeVar

Key = TypeVar("Key")
Value = TypeVar("Value")


class Recent(Generic[Key, Value]):
    """Values by key, in two halves: when the newer half is full, the older one is forgotten.

    A key that is asked for again moves to the newer half, so what occurs often stays.
    """

    def __init__(self, most: int):
        self.half = most // 2
        self.new: dict[Key, Value] = {}
        self.old: dict[Key, Value] = {}

    def forget(self) -> None:
        """Make room if the newer half is full."""
        if len(self.new) > self.half:
            self.old, self.new = self.new, {}

    def missing(self, keys: Iterable[Key]) -> set[Key]:
        """Those of the keys whose value is not remembered; the others are in ``new`` until the next ``forget``."""
        absent = set(keys).difference(self.new)
        again = {key: self.old[key] for key in absent if key in self.old}
        self.new |= again
        return absent.difference(again)
