"""Swap a table's files without exposing a partially committed state to readers.

New files are first written in full to a staging folder next to the table. A table-level marker
then records the planned moves and is cleared only after all of them complete. While the marker
exists, this library's readers raise an error and the next writer completes the swap. External
Parquet readers do not check the marker, so each affected partition temporarily holds an unreadable
guard file that makes them fail.

A writer that detects a concurrent write before creating the marker aborts without changing the
table. This detects overlapping jobs, but it is not a lock.

No data is deleted. Replaced files are kept under ``_swaps/<table>/<swap>/retired``.
"""

import json
import posixpath
from collections.abc import Collection, Iterable, Sequence
from functools import partial
from typing import NoReturn

from chatterlake.session import run_concurrently
from chatterlake.sources.location import Location

_SWAPS = "_swaps"
_PENDING = "_PENDING"
_GUARD = "swap-pending.parquet"

# A fully written file or folder, and its destination path relative to the table.
IncomingFile = tuple[Location, str]


class PendingSwapError(RuntimeError):
    """Raised when a table has an in-progress or interrupted swap."""


class ConflictError(RuntimeError):
    """Raised when another writer modified the table while new files were being staged."""


class Swap:
    """A single file swap. New files are written to ``staging``, which is not visible to readers."""

    def __init__(self, table: Location) -> None:
        finish_pending(table)
        self._table = table
        self._folder = _get_swap_folder(table).new_folder("swap")
        self.staging = self._folder / "staging"

    def add(self) -> None:
        """Append the staged files. A partial append still adds whole rows, so needs no marker."""
        self._require_no_other()
        self.staging.merge_into(self._table)
        self._folder.remove()

    def commit(
        self,
        incoming: Sequence[IncomingFile],
        outgoing: Collection[str],
        partitions: Iterable[str],
    ) -> None:
        """Replace the ``outgoing`` files with the ``incoming`` files, all within ``partitions``.

        Raises :class:`ConflictError` if an ``outgoing`` file is missing: another writer has
        already rewritten its rows, so the incoming files would duplicate them.
        """
        table = self._table
        self._require_no_other()
        if missing_path := next(
            (path for path in outgoing if not (table / path).exists()), None
        ):
            self.give_up(f"replaced {missing_path}")
        plan = {
            "swap": self._folder.name,
            "guarded": [
                partition for partition in partitions if (table / partition).exists()
            ],
            "outgoing": list(outgoing),
            "incoming": [
                (posixpath.relpath(source.uri, table.uri), path)
                for source, path in incoming
            ],
        }
        (_get_swap_folder(table) / _PENDING).create(json.dumps(plan))
        _execute_swap(table, **plan)
        if not outgoing:
            self._folder.remove()

    def give_up(self, conflicting_action: str) -> NoReturn:
        """Abort the swap: delete the staged files and raise :class:`ConflictError`."""
        self._folder.remove()
        raise ConflictError(
            f"another writer {conflicting_action} in {self._table.uri}; run this job again"
        )

    def _require_no_other(self) -> None:
        if (_get_swap_folder(self._table) / _PENDING).exists():
            self.give_up("began an exchange")


def require_no_pending_swap(table: Location) -> None:
    """Raise :class:`PendingSwapError` if a pending swap makes the table unsafe to read."""
    if (_get_swap_folder(table) / _PENDING).exists():
        raise PendingSwapError(
            f"files of {table.uri} are being exchanged; if their writer has stopped,"
            " its next run or the recover command completes this"
        )


def finish_pending(table: Location) -> None:
    """Complete the table's interrupted swap, if any. Only writers may call this."""
    marker = _get_swap_folder(table) / _PENDING
    if marker.exists():
        _execute_swap(table, **json.loads(marker.read_text()), is_resumed=True)


def find_pending_tables(root: Location, max_depth: int = 4) -> list[Location]:
    """Return the tables with a pending swap, up to ``max_depth`` levels below ``root``."""
    patterns = (f"{'*/' * depth}{_SWAPS}/*/{_PENDING}" for depth in range(max_depth))
    markers = (path.split("/") for pattern in patterns for path in root.glob(pattern))
    return [
        root / "/".join([*parent_parts, name]) for *parent_parts, _, name, _ in markers
    ]


def _get_swap_folder(table: Location) -> Location:
    return table.parent / _SWAPS / table.name


def _execute_swap(
    table: Location,
    swap: str,
    guarded: Sequence[str],
    outgoing: Sequence[str],
    incoming: Sequence[Sequence[str]],
    is_resumed: bool = False,
) -> None:
    """Execute a swap plan idempotently. Moves that already completed are no-ops."""
    folder = _get_swap_folder(table) / swap
    guard_paths = [posixpath.join(name, _GUARD) for name in guarded]
    retired_folder = folder / "retired"
    backup_folder = folder / "spares" if is_resumed else None

    def create_guard_file(path: str) -> None:
        if not (table / path).exists() and not (retired_folder / path).exists():
            (table / path).create("The files of this partition are being exchanged.\n")

    def retire_file(path: str) -> None:
        (table / path).merge_into(retired_folder / path, backup_folder)

    run_concurrently(
        table.spark, [partial(create_guard_file, path) for path in guard_paths]
    )
    run_concurrently(table.spark, [partial(retire_file, path) for path in outgoing])
    for source, path in incoming:
        (table / source).merge_into(table / path, backup_folder)
    run_concurrently(table.spark, [partial(retire_file, path) for path in guard_paths])
    (_get_swap_folder(table) / _PENDING).merge_into(folder / "plan.json", backup_folder)
