"""Outputs under a stable name, each run's as a version of its own.

An output is a folder that holds one folder per version. A version counts once it
is complete, and readers take the newest complete one. So a new run replaces the
last one for all who look from then on, a run that stops half-way changes nothing,
and results that are still being read keep their files.

Of the versions that one session writes under a name, the newest two stay; older
ones are removed when the session ends. Versions of earlier sessions are never
touched: `outdated` lists them for a retention job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from ..config import file_system

COMPLETE = "_complete"
_written: dict[str, list[str]] = {}


def _versions(spark: SparkSession, folder: str) -> list[str]:
    """Complete versions under a name, oldest first."""
    fs, path = file_system(spark, folder)
    if not fs.exists(path):
        return []
    names = sorted(x.getPath().getName() for x in fs.listStatus(path) if x.isDirectory())
    return [f"{folder}/{n}" for n in names if fs.exists(file_system(spark, f"{folder}/{n}/{COMPLETE}")[1])]


def new_version(spark: SparkSession, folder: str) -> str:
    """Where to write the next version; `publish` it when it is complete."""
    last = _versions(spark, folder)[-1:]
    number = int(last[0].split("/")[-1].split("-")[0]) + 1 if last else 1
    return f"{folder}/{number:08d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, version: str) -> None:
    """Make a written version the newest one of its name."""
    fs, marker = file_system(spark, f"{version}/{COMPLETE}")
    fs.create(marker, True).close()
    own = _written.setdefault(version.rsplit("/", 1)[0], [])
    own.append(version)
    if len(own) > 2:
        fs.deleteOnExit(file_system(spark, own.pop(0))[1])


def newest(spark: SparkSession, folder: str) -> str:
    """The newest complete version under a name."""
    found = _versions(spark, folder)
    if not found:
        raise FileNotFoundError(f"nothing complete under {folder}")
    return found[-1]


def outdated(spark: SparkSession, folder: str) -> list[str]:
    """Complete versions that newer ones have replaced."""
    return _versions(spark, folder)[:-1]
