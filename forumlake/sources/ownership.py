"""Tracks the paths written by the current run, which are the only ones the library ever deletes.

A path's name or location does not prove who created it or who still reads it. Files from earlier
runs are therefore only reported, and deleting them is left to the operator.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrameWriter, SparkSession

from forumlake.sources import files

_owned_folders: set[str] = set()
_exported_names: dict[str, set[str]] = {}


def register_owned_folder(spark: SparkSession, folder: str) -> None:
    """Record ownership of a directory that this run is about to create under a generated name."""
    _owned_folders.add(files.qualify_path(spark, folder))


def release_ownership(spark: SparkSession, path: str) -> None:
    """Protect the directory containing ``path`` from deletion, because it is now referenced elsewhere."""
    _owned_folders.difference_update(
        files.list_path_ancestors(files.qualify_path(spark, path))
    )


def remove_owned_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Delete the given paths that this run owns, and return the rest."""
    unowned_paths = []
    for path in paths:
        uri = files.qualify_path(spark, path)
        if _owned_folders.isdisjoint(files.list_path_ancestors(uri)):
            unowned_paths.append(path)
        else:
            _delete_path(spark, uri)
            _owned_folders.discard(uri)
    return unowned_paths


def replace_export(spark: SparkSession, writer: DataFrameWriter, folder: str) -> None:
    """Export unversioned files to ``folder``, overwriting this run's previous export there.

    Raises ``FileExistsError`` without making any changes if the directory contains anything else.
    """
    uri = files.qualify_path(spark, folder)
    existing_names = set(files.list_names(spark, uri))
    if unowned_names := existing_names - _exported_names.get(uri, set()):
        raise FileExistsError(
            f"{folder} holds {min(unowned_names)}, which this run did not export; empty it or name another"
        )
    for name in existing_names:
        _delete_path(spark, f"{uri}/{name}")
    try:
        writer.mode("append").save(uri)
    finally:
        _exported_names[uri] = set(files.list_names(spark, uri))


def _delete_path(spark: SparkSession, uri: str) -> None:
    fs, hadoop_path = files.locate(spark, uri)
    fs.delete(hadoop_path, True)
