"""An append-only log of small, sequentially numbered JSON files that jobs use to track completed work."""

import json
from collections.abc import Sequence
from typing import Any

from casetally.storage.files import exists, list_folder, publish, read_bytes


class Journal(Sequence):
    """The records stored at ``uri``, oldest first. Records are written atomically and are immutable."""

    def __init__(self, uri: str) -> None:
        self._uri = uri

    def __len__(self) -> int:
        return sum(
            entry.extension == "json"
            for entry in list_folder(self._uri, missing_ok=True)
        )

    def __getitem__(self, index: int) -> Any:
        if not exists(self._file(index)):
            raise IndexError(f"{self._uri} has no record {index}")
        return json.loads(read_bytes(self._file(index)))

    def add(self, index: int, record: Any) -> None:
        """Append a record at ``index``, which must be the journal's length when the work began.

        This is an optimistic concurrency check, not a lock. It detects records appended in the meantime, but two
        simultaneous writers can both pass it, losing one record. The scheduler must prevent overlapping runs.
        """
        if len(self) != index:
            raise RuntimeError(f"Another writer added to {self._uri} meanwhile")
        with publish(self._file(index)) as file:
            file.write(json.dumps(record, indent=1).encode())

    def _file(self, index: int) -> str:
        return f"{self._uri}/{index:08d}.json"
