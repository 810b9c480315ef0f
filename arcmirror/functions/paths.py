"""Mirror path expressions: file names, relative paths, destinations, the
safety test, and the folder prefixes of a stored path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_name(file_url: Column) -> Column:
    """The part of a URL after its last '/', not percent-decoded."""
    return F.substring_index(file_url, "/", -1)


def rel_path(directory: Column, name: Column) -> Column:
    """``directory/name``, or the name alone when the directory is ''."""
    return F.when(directory == "", name).otherwise(F.concat(directory, F.lit("/"), name))


def directory_of(relative: Column) -> Column:
    """The directory of a relative path: all before its last '/', '' without one."""
    return relative.substr(F.lit(1), F.length(relative) - F.length(file_name(relative)) - 1)


def folder_prefix(folder: Column) -> Column:
    """A folder with exactly one '/' appended unless it already ends with '/'."""
    return F.when(folder.endswith("/"), folder).otherwise(F.concat(folder, F.lit("/")))


def destination(download_dir: Column, relative: Column) -> Column:
    """Where a task's file lands: the download folder, '/', the relative path."""
    return F.concat(folder_prefix(download_dir), relative)


def is_unsafe(relative: Column) -> Column:
    """A relative path that escapes its folder: absolute, or with a '..' segment."""
    return relative.startswith("/") | F.array_contains(F.split(relative, "/"), "..")


def folder_prefixes(path: Column) -> Column:
    """array<string>: every prefix of ``path`` that ends with '/' and is
    shorter than the path, e.g. 'hdfs:///m/a' gives 'hdfs:/', 'hdfs://',
    'hdfs:///', 'hdfs:///m/'.  Used to match stored paths to folders with an
    equi-join instead of a prefix (theta) join."""
    parts = F.split(path, "/")
    return F.filter(
        F.transform(F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
                    lambda i: F.concat(F.array_join(F.slice(parts, F.lit(1), i), "/"), F.lit("/"))),
        lambda p: F.length(p) < F.length(path))
