"""Commit log that maps a table's day partitions to immutable data directories.

Each commit is one small file, and the latest commit defines the table's current state.
"""

import json
import uuid
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from audiloom.sources.folders import Folder

COMMITS_DIR = "_commits"
COMMIT_PREFIX = "commit-"


class Release(NamedTuple):
    """A version of a day partition: the writes that contain its rows, and whether it was published in full."""

    writes: list[str]
    complete: bool


class RejectedWrite(NamedTuple):
    """A day partition that was written but not published, with the rejection reason."""

    day: str
    reason: str


EMPTY_RELEASE = Release([], False)


@dataclass(frozen=True)
class Commit:
    """A snapshot of a table's state.

    `releases` lists each day's versions, with the current one last. `held` contains rejected writes by write ID.
    """

    number: int = 0
    releases: dict[str, list[Release]] = field(default_factory=dict)
    held: dict[str, RejectedWrite] = field(default_factory=dict)

    def newest(self, table_dir: Folder) -> "Commit":
        """Return the latest commit, skipping the directory listing if this commit exists and has no successor."""
        log_dir = table_dir / COMMITS_DIR
        is_latest = not log_dir.is_marked(
            _commit_file_name(self.number + 1)
        ) and log_dir.is_marked(_commit_file_name(self.number))
        if is_latest or not (commit_files := log_dir.names(COMMIT_PREFIX)):
            return self
        payload = json.loads(log_dir.read_text(commit_files[-1]))
        releases = {
            day: [Release(*entry) for entry in history]
            for day, history in payload["releases"].items()
        }
        return Commit(
            payload["number"],
            releases,
            {
                write_id: RejectedWrite(*entry)
                for write_id, entry in payload["held"].items()
            },
        )

    def followed_by(self, table_dir: Folder, **changes) -> "Commit":
        """Write and return the next commit, failing if another writer has committed first.

        The commit is written to a temporary file and then renamed, so readers never see a partial file.
        """
        commit = replace(self, number=self.number + 1, **changes)
        temp_name = f"draft-{uuid.uuid4().hex}"
        if max(
            (table_dir / COMMITS_DIR).names(COMMIT_PREFIX), default=""
        ) > _commit_file_name(self.number):
            raise OSError(
                f"another writer has committed to {table_dir.path} in the meantime"
            )
        (table_dir / COMMITS_DIR).write_text(temp_name, json.dumps(asdict(commit)))
        (table_dir / COMMITS_DIR / temp_name).move_to(
            table_dir / COMMITS_DIR / _commit_file_name(commit.number)
        )
        return commit

    def in_force(self, day: str) -> Release:
        return (self.releases.get(day) or [EMPTY_RELEASE])[-1]

    def visible(self) -> set[tuple[str, str]]:
        """Return the (write ID, day) pairs of the directories visible to readers."""
        return {
            (write_id, day)
            for day in self.releases
            for write_id in self.in_force(day).writes
        }

    def offered(self) -> set[tuple[str, str]]:
        return {
            (write_id, rejected_write.day)
            for write_id, rejected_write in self.held.items()
        }

    def remembered(self) -> set[tuple[str, str]]:
        """Return the (write ID, day) pairs of current releases, releases kept for rollback, and rejected writes."""
        all_releases = (
            (day, release)
            for day, history in self.releases.items()
            for release in history
        )
        return {
            (write_id, day)
            for day, release in all_releases
            for write_id in release.writes
        } | self.offered()


def superseded_commits(table_dir: Folder) -> list[str]:
    """Return the paths of all commit files except the latest, which is self-contained.

    Delete them in the order returned, oldest first.
    """
    return [
        (table_dir / COMMITS_DIR / name).path
        for name in (table_dir / COMMITS_DIR).names(COMMIT_PREFIX)[:-1]
    ]


def _commit_file_name(number: int) -> str:
    return f"{COMMIT_PREFIX}{number:09d}.json"
