"""Lightweight state stored as versioned JSON documents, where the highest version is current."""

import json
from bisect import bisect_left
from dataclasses import dataclass

from tillhouse.storage.location import Location


def _file_name(version: int) -> str:
    return f"{version:010d}.json"


@dataclass(frozen=True)
class Journal:
    """A versioned state log. Version 0 is the initial empty state. Earlier versions must not be deleted."""

    location: Location

    def version(self) -> int:
        """Return the latest version. Streams save one per batch, so use exponential search instead of listing."""

        def is_missing(version: int) -> bool:
            return not (self.location / _file_name(version)).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def load(self, version: int | None = None) -> dict:
        """Load the document at `version`, defaulting to the latest."""
        version = self.version() if version is None else version
        return (
            json.loads((self.location / _file_name(version)).read_text())
            if version
            else {}
        )

    def save(self, document: dict, after: int) -> None:
        """Commit `document` as version `after + 1`. Fails if another writer committed that version first."""
        self.location.publish_text(
            _file_name(after + 1), json.dumps(document, indent=1)
        )
