"""Atomic writes to a plain folder of files.

Spark's save modes are not crash-safe: an append can leave partial output behind, and an overwrite
deletes the old files before the new ones are in place. Here Spark writes to a draft folder next to
the data. A small manifest then commits the write, and the files are renamed into place in parallel;
if that is interrupted, the next writer completes it from the manifest. A folder supports only one
writer at a time.

A run deletes only files it wrote itself. Replaced files from any other run stay under
``_writes/<id>/replaced``, where ``leftovers`` lists them for their owner to clean up.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain

from pyspark.sql import SparkSession

from tallyhouse.sources.filesystem import FileSystem, parallel_map

_written_in_this_run: set[str] = set()


class IncompleteWriteError(RuntimeError):
    """Raised when a folder has a partially published write, so its files are inconsistent."""


class PublishedFolder:
    """A folder that is modified only through atomic writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self.files = FileSystem(spark, self.path)
        self._writes = f"{self.path}/_writes"
        self._pending = f"{self._writes}/pending.json"

    def exists(self) -> bool:
        return self.files.exists(self.path)

    def names(self) -> list[str]:
        """List the published files and subfolders; empty if the folder does not exist yet."""
        self._require_settled()
        return self.files.names(self.path) if self.exists() else []

    def has_write(self, write_id: str) -> bool:
        """Return whether a write with this ID has been published."""
        return self.files.exists(self._receipt(write_id))

    def leftovers(self) -> list[str]:
        """List folders of replaced files and aborted drafts, safe to delete if no write is active."""
        self._require_settled()
        names = (
            self.files.names(self._writes) if self.files.exists(self._writes) else []
        )
        return [
            f"{self._writes}/{name}" for name in names if not name.endswith(".json")
        ]

    @contextmanager
    def draft(
        self, replacing: Iterable[str] = (), write_id: str | None = None
    ) -> Iterator[str]:
        """Yield a draft path to write to, and publish its contents if the block succeeds.

        ``replacing`` names the entries, or files within them, to replace. Other subfolders that
        exist in both the draft and the target folder are merged. A write that changes nothing is
        not recorded.
        """
        self.recover()
        attempt = uuid.uuid4().hex
        attempt_dir = f"{self._writes}/{attempt}"
        yield f"{attempt_dir}/draft"
        existing = set(self.names())
        replacing = sorted(
            {name for name in replacing if name.partition("/")[0] in existing}
        )
        draft_files = self.files.leaves(f"{attempt_dir}/draft")
        if draft_files or replacing:
            manifest = {
                "attempt": attempt,
                "write_id": write_id or attempt,
                "replacing": replacing,
            }
            self.files.write_text(f"{attempt_dir}/note.json", json.dumps(manifest))
            self.files.move(f"{attempt_dir}/note.json", self._pending)
            self._publish(**manifest)
        self._free_own_files(attempt_dir, replacing)
        created = {
            name.partition("/")[0] for name in draft_files
        } - existing.difference(replacing)
        _written_in_this_run.update(
            f"{self.path}/{name}" for name in created.union(draft_files)
        )

    def recover(self) -> None:
        """Complete a committed but partially published write. Only the writer may call this."""
        if self.files.exists(self._pending):
            self._publish(**json.loads(self.files.read_text(self._pending)))

    def _publish(self, attempt: str, write_id: str, replacing: list[str]) -> None:
        """Move the draft into place. Safe to retry after a failure at any point."""
        fs = self.files
        draft_dir, replaced_dir = (
            f"{self._writes}/{attempt}/{subdir}" for subdir in ("draft", "replaced")
        )

        def move_to_replaced(name: str) -> None:
            if not fs.exists(f"{replaced_dir}/{name}"):
                fs.move(f"{self.path}/{name}", f"{replaced_dir}/{name}")

        def list_paths_to_move(name: str) -> list[str]:
            if name not in existing:
                return [name]
            return [f"{name}/{child}" for child in fs.names(f"{draft_dir}/{name}")]

        parent_dirs = {
            f"{replaced_dir}/{name}".rpartition("/")[0] for name in replacing
        }
        parallel_map(fs.make_folder, parent_dirs)
        parallel_map(move_to_replaced, replacing)
        existing = set(fs.names(self.path))
        to_move = list(
            chain.from_iterable(parallel_map(list_paths_to_move, fs.names(draft_dir)))
        )
        parallel_map(
            lambda name: fs.move(f"{draft_dir}/{name}", f"{self.path}/{name}"), to_move
        )
        fs.move(self._pending, self._receipt(write_id))

    def _free_own_files(self, attempt_dir: str, replacing: list[str]) -> None:
        files = self.files.leaves(f"{attempt_dir}/replaced") if replacing else []
        replaced = {*replacing, *files}
        owned = {
            name for name in replaced if f"{self.path}/{name}" in _written_in_this_run
        }
        owned_paths = [
            f"{attempt_dir}/draft",
            *(f"{attempt_dir}/replaced/{name}" for name in files if name in owned),
        ]
        parallel_map(
            self.files.delete, [attempt_dir] if owned == replaced else owned_paths
        )
        _written_in_this_run.difference_update(f"{self.path}/{name}" for name in owned)

    def _require_settled(self) -> None:
        if self.files.exists(self._pending):
            raise IncompleteWriteError(
                f"{self.path} is being written, or its last write stopped; rerun the writing job"
            )

    def _receipt(self, write_id: str) -> str:
        return f"{self._writes}/done-{write_id}.json"
