"""What the operators need from the cluster: their code on the executors, and scratch space that is given back."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from claimloom.sources.files import FileSystem
from claimloom.sources.scratch import (
    passing_scratch,
    new_scratch_folder,
    get_shared_folder,
)

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A session that starts with these settings is left alone. Any other has them only while a ``stored`` step runs.
CORPUS_SETTINGS = {_SHUFFLE_CLEANUP_KEY: "true"}
_contexts_with_library = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Let the executors' Python workers import this library, unless it came as an archive and so is there already."""
    package = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_library or not package.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    path = f"{get_shared_folder(spark)}/claimloom-{uuid4().hex}.zip"
    FileSystem(spark).create_file(path, content.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def stored(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function of a DataFrame run at once and keep its result as a Parquet table in the shared folder.

    The scratch tables and shuffle files that it needed on the way are removed, so a chain of such steps takes the
    disk space of its largest step, not that of all together.
    """

    @wraps(step)
    def run(rows: DataFrame, *arguments, **options) -> DataFrame:
        spark = rows.sparkSession
        path = new_scratch_folder(spark, step.__name__.strip("_"))
        with passing_scratch(spark), _enable_shuffle_cleanup(spark):
            result = step(rows, *arguments, **options)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return run


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")
