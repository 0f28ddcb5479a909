"""Sets of tables that change together.

Every run writes its tables to a new folder.  When all of them are complete, one
small file, ``CURRENT``, is replaced to name that folder.  A run that stops at
any point leaves the former set as it was, and readers never see tables of two
runs mixed.  Former sets stay until their owner removes them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from starmart.sources.workspace import path_exists

POINTER = "CURRENT"


def _replace_pointer(spark: SparkSession, root: str, version: str) -> None:
    """Write the pointer beside its place, then rename it into place in one step."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    draft = hadoop.Path(f"{root}/{version}/{POINTER}")
    stream = draft.getFileSystem(conf).create(draft, True)
    stream.writeBytes(version)
    stream.close()
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(draft.toUri(), conf).rename(draft, hadoop.Path(f"{root}/{POINTER}"), options)


@contextmanager
def new_version(spark: SparkSession, root: str) -> Iterator[str]:
    """A new folder under ``root`` to write tables to.  It becomes the current
    one when the block ends, and not if the block raises."""
    root, version = root.rstrip("/"), f"set-{uuid.uuid4().hex}"
    yield f"{root}/{version}"
    _replace_pointer(spark, root, version)


def current_version(spark: SparkSession, root: str) -> str:
    """The folder with the current tables of ``root``."""
    root = root.rstrip("/")
    if not path_exists(spark, f"{root}/{POINTER}"):
        raise FileNotFoundError(f"{root} holds no complete set of tables")
    return f"{root}/{spark.read.text(f'{root}/{POINTER}').first().value}"


__all__ = ["current_version", "new_version"]
