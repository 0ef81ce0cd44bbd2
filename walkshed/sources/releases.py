"""Timestamped releases of a published table, with point-in-time restore."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import suppress
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from walkshed.sources.published import PublishedFolder

RETENTION = timedelta(days=7)


class Release(NamedTuple):
    """An edition active from ``released_at`` (inclusive) until the next release. Times are UTC."""

    edition: str
    released_at: datetime
    replaced_at: datetime | None = None


class ReleaseRefused(ValueError):
    """The requested release is invalid. Nothing was changed."""


class Releases:
    """Release history of a published folder. Timestamps come from the caller, never the clock.

    A release is identified by its timestamp, so retries are idempotent: repeating a request only
    completes any unfinished steps.
    """

    def __init__(
        self, published: PublishedFolder, retention: timedelta = RETENTION
    ) -> None:
        self.published = published
        self.retention = retention

    def __iter__(self) -> Iterator[Release]:
        """Yield all releases, newest first."""
        replaced_at = None
        for entry in self.published.history():
            released_at = datetime.fromisoformat(entry["released_at"])
            yield Release(entry["edition"], released_at, replaced_at)
            replaced_at = released_at

    def standing_at(self, as_of: datetime) -> Release | None:
        """Return the release that was active at ``as_of``, even if it has since expired."""
        return next(
            (
                release
                for release in self
                if release.released_at <= _to_naive_utc(as_of)
            ),
            None,
        )

    def publish(self, build: Callable[[], DataFrame], at: datetime) -> Release:
        """Publish the DataFrame returned by ``build``, replacing all previous rows."""

        def stage() -> str:
            df = build()
            return self.published.stage(df.schema, df.write.parquet)

        return self._release(stage, _to_naive_utc(at))

    def restore(self, as_of: datetime, at: datetime) -> Release:
        """Republish the edition that was active at ``as_of`` without reading or copying rows."""
        as_of = _to_naive_utc(as_of)
        at = _to_naive_utc(at)
        target = self.standing_at(as_of)
        if as_of >= at or not target or not self._is_kept(target, at):
            raise ReleaseRefused(f"no release that is kept at {at} covers {as_of}")
        release = self._release(lambda: target.edition, at)
        if release.edition != target.edition:
            raise ReleaseRefused(f"other rows were already released at {at}")
        return release

    def read(self, release: Release) -> DataFrame:
        """Read the rows of a release."""
        return self.published.spark.read.parquet(
            self.published.folder(release.edition).path
        )

    def expired_folders(self, at: datetime) -> list[str]:
        """List folders that no retained release uses. Deletion is left to the storage owner."""
        releases, folders = list(self), []
        retained = {
            release.edition
            for release in releases
            if self._is_kept(release, _to_naive_utc(at))
        }
        for edition in sorted({release.edition for release in releases} - retained):
            with suppress(FileNotFoundError):
                folders.append(self.published.folder(edition).path)
        return folders

    def _is_kept(self, release: Release, at: datetime) -> bool:
        return release.replaced_at is None or at <= release.replaced_at + self.retention

    def _release(self, stage: Callable[[], str], at: datetime) -> Release:
        existing = self.standing_at(at)
        latest = next(iter(self), None)
        if existing and existing.released_at == at:
            self.published.recover()
            return existing
        if existing != latest:
            raise ReleaseRefused(
                f"{at} is before the latest release, of {latest.released_at}"
            )
        release = Release(stage(), at)
        self.published.switch_to(release.edition, released_at=at.isoformat())
        return release


def _to_naive_utc(timestamp: datetime) -> datetime:
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
