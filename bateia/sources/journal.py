"""A file-based journal that tracks a table's staged and applied changes for crash recovery.

Appends and merges are not safe to retry after an interruption, so their rows are first written to a hidden
staging directory, which is then marked ready. Publishing a ready directory is idempotent.

    <table>/.journal/staged/<attempt>.<change>/            staged rows, then a ready marker named after the mode
    <table>/.journal/applied/<change>                      marker for a published change
    <table>/.journal/notes/<topic>/<number>,<field>,...    job metadata for subsequent runs
    <table>/.journal/columns/<number>                      table schema, used to restore a lost catalog entry
"""

import json
import uuid
from dataclasses import dataclass
from enum import Enum
from urllib.parse import quote, unquote

from pyspark.sql.types import StructType

from bateia.sources.files import Folder


class PublishMode(Enum):
    """The write mode used to publish staged rows. Each value is the file name of the ready marker."""

    APPEND = "_APPEND"
    REPLACE_PARTITIONS = "_REPLACE"
    REPLACE_ALL = "_REPLACE_ALL"
    OVERWRITE_PARTITIONS = "_OVERWRITE"


@dataclass(frozen=True)
class StagedChange:
    id: str
    mode: PublishMode
    folder: Folder


@dataclass(frozen=True)
class ChangeMetadata:
    fields: list[str]
    written_at: int


class Journal:
    def __init__(self, table_folder: Folder):
        self._staged = table_folder.child(".journal/staged")
        self._applied = table_folder.child(".journal/applied")
        self._notes = table_folder.child(".journal/notes")
        self._columns = table_folder.child(".journal/columns")

    def begin(self, change_id: str, mode: PublishMode) -> StagedChange:
        """Start a change with a unique staging directory to isolate it from earlier failed attempts."""
        return StagedChange(
            change_id,
            mode,
            self._staged.child(f"{uuid.uuid4().hex}.{_encode_change_id(change_id)}"),
        )

    def mark_ready(self, change: StagedChange) -> None:
        change.folder.touch(change.mode.value)

    def mark_applied(self, change: StagedChange) -> None:
        self._applied.touch(_encode_change_id(change.id))

    def is_applied(self, change_id: str) -> bool:
        return self._applied.has(_encode_change_id(change_id))

    def applied_at(self, change_id: str) -> int:
        """Return the time a change was published, using the same clock as `ChangeMetadata.written_at`."""
        return self._applied.modified_at(_encode_change_id(change_id))

    def add_note(self, topic: str, *fields: object) -> None:
        """Record a metadata entry atomically by encoding its fields in the name of an empty file."""
        folder = self._notes.child(topic)
        folder.touch(
            ",".join(
                [
                    f"{len(folder.names()):09}",
                    *(quote(str(field), safe="") for field in fields),
                ]
            )
        )

    def notes(self, topic: str) -> list[ChangeMetadata]:
        """Return the metadata entries for `topic`, oldest first."""
        folder = self._notes.child(topic)
        return [
            ChangeMetadata(
                [*map(unquote, name.split(",")[1:])], folder.modified_at(name)
            )
            for name in folder.names()
        ]

    def columns(self) -> StructType | None:
        """Return the latest recorded schema, or None if no schema has been recorded."""
        versions = self._columns.visible_names()
        return (
            StructType.fromJson(json.loads(self._columns.read_text(versions[-1])))
            if versions
            else None
        )

    def note_columns(self, schema: StructType) -> None:
        if schema != self.columns():
            self._columns.write_text(
                f"{len(self._columns.visible_names()):09}", schema.json()
            )

    def staging_folders(self) -> dict[Folder, str]:
        """Map each staging directory left by an interrupted run, complete or partial, to its change ID."""
        return {
            self._staged.child(name): unquote(name.partition(".")[2])
            for name in self._staged.names()
        }

    def pending(self) -> list[StagedChange]:
        """Return the changes that an interrupted run fully staged but did not finish publishing."""
        changes = []
        for folder, change_id in self.staging_folders().items():
            if not self.is_applied(change_id):
                changes += [
                    StagedChange(change_id, mode, folder)
                    for mode in PublishMode
                    if folder.has(mode.value)
                ]
        return changes


def _encode_change_id(change_id: str) -> str:
    if not change_id:
        raise ValueError("A change needs an id")
    return quote(change_id, safe="").replace(".", "%2E")
