"""Master-data CSV feeds: schemas, parsing into typed rows, and rejection of invalid lines.

The files have a header and no quoting. They are read as numbered lines rather than with Spark's CSV reader because
later lines override earlier ones and invalid lines must be reported with their line number.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    element_at,
    explode,
    get,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    split,
    struct,
    when,
)

from claimloom.functions.text import null_if_empty
from claimloom.operators.joins import lookup_join
from claimloom.operators.ordering import number_rows
from claimloom.sources.files import FileSystem, read_table, table_path
from claimloom.sources.scratch import materialize
from claimloom.sources.tables import FEED_LINES, LONG, TEXT, Columns, Table

_HEADER_LINE = 1
_ID_PATTERN = r"\A[0-9]{0,18}\z"


@dataclass(frozen=True, eq=False)
class Feed:
    name: str
    # Listed in file order. LONG fields are IDs.
    fields: Columns
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    @property
    def table(self) -> Table:
        """The staging table for the feed's valid rows."""
        return Table(
            f"feed_{self.name}", dict(file_id=LONG, line_no=LONG, **self.fields)
        )


PERSON = Feed(
    "person",
    dict(id=LONG, first_name=TEXT, last_name=TEXT, email=TEXT, midinit=TEXT, dob=TEXT),
    max_lengths=dict(first_name=50, last_name=50, email=100, midinit=50, dob=30),
)
EMPLOYEE = Feed(
    "employee", dict(entity_id=LONG, national_id=TEXT, birth_date=TEXT, rowguid=TEXT)
)
CONTACT = Feed("contact", dict(entity_id=LONG, first_name=TEXT, last_name=TEXT))
ENTITY_ADDRESS = Feed("entity_address", dict(entity_id=LONG, address_id=LONG))
ADDRESS = Feed(
    "address", dict(address_id=LONG, line1=TEXT, line2=TEXT, city=TEXT, state_id=LONG)
)
STATE = Feed(
    "state", dict(state_id=LONG, state_code=TEXT, country_code=TEXT, rowguid=TEXT)
)

PROVIDER_FEEDS = (EMPLOYEE, CONTACT, ENTITY_ADDRESS, ADDRESS, STATE)
FEEDS = (PERSON, *PROVIDER_FEEDS)


def read_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``feed_lines`` table in ``folder`` if it exists, otherwise read the lines of its CSV files."""
    if FileSystem(spark).exists(table_path(folder, FEED_LINES)):
        return read_table(spark, folder, FEED_LINES)
    return read_feed_files(spark, folder)


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files ``<folder>/<feed>/<file>`` as feed lines, assigning file IDs in path order.

    A large file is split across many tasks. Each task numbers the lines in its own block, and those numbers are then
    offset by the line counts of the preceding blocks.
    """
    lines = materialize(
        spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
            col("value").alias("raw_line"),
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("place"),
        )
    )
    block_key = ["file_path", "file_block_start"]
    file_ids = number_rows(
        lines.select("file_path").distinct(), ["file_path"], "file_id"
    ).rows
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    block_offsets = (
        lines.groupBy(*block_key)
        .agg(count("*").alias("lines"), F.max("place").alias("last_place"))
        .select(*block_key, (cumulative_lines - col("last_place")).alias("shift"))
        .join(file_ids, "file_path")
    )
    derived_cols = {
        "line_no": col("place") + col("shift"),
        "feed": element_at(split("file_path", "/"), -2),
    }
    return (
        lookup_join(lines, block_offsets, block_key, "inner")
        .withColumns(derived_cols)
        .select(*FEED_LINES.columns)
    )


def parse_valid_rows(feed_lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse one feed's valid lines into rows of ``feed.table``. Empty fields become null."""
    fields = (
        null_if_empty(_get_field(index)).try_cast(data_type).alias(name)
        for index, (name, data_type) in enumerate(feed.fields.items())
    )
    lines = _split_lines(feed_lines.filter(col("feed") == feed.name))
    return lines.filter(_first_validation_error(feed).isNull()).select(
        "file_id", "line_no", *fields
    )


def find_invalid_lines(
    feed_lines: DataFrame, feeds: tuple[Feed, ...] | None = None
) -> DataFrame:
    """Return the raw lines that fail validation with their ``problem``, optionally restricted to ``feeds``."""
    if feeds:
        feed_lines = feed_lines.filter(col("feed").isin([feed.name for feed in feeds]))
    error = lit("unknown feed")
    for feed in feeds or FEEDS:
        error = when(col("feed") == feed.name, _first_validation_error(feed)).otherwise(
            error
        )
    return (
        _split_lines(feed_lines)
        .select(*FEED_LINES.columns, error.alias("problem"))
        .dropna(subset="problem")
    )


def get_latest_rows(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate feed rows by ``key``, keeping the last one delivered. Rows with a null key are dropped."""
    value_cols = [
        name for name in df.columns if name not in (key, "file_id", "line_no")
    ]
    latest = max_by(struct(*value_cols), struct("file_id", "line_no"))
    return (
        df.dropna(subset=key).groupBy(key).agg(latest.alias("row")).select(key, "row.*")
    )


def _split_lines(feed_lines: DataFrame) -> DataFrame:
    """Split non-header lines into ``fields``. Using ``explode`` stops Spark from repeating the split for each check."""
    line = col("raw_line")
    fields = split(
        when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line), ","
    )
    return feed_lines.filter(col("line_no") != _HEADER_LINE).withColumn(
        "fields", explode(array(fields))
    )


def _get_field(index: int) -> Column:
    return get("fields", index)


def _first_validation_error(feed: Feed) -> Column:
    """Return the first validation error for a line of this feed, or null if the line is valid."""
    indexes = {name: index for index, name in enumerate(feed.fields)}
    invalid_ids = [
        ~_get_field(indexes[name]).rlike(_ID_PATTERN)
        for name, data_type in feed.fields.items()
        if data_type == LONG
    ]
    too_long = [
        length(_get_field(indexes[name])) > limit
        for name, limit in feed.max_lengths.items()
    ]
    return (
        when(~array_size("fields").eqNullSafe(len(feed.fields)), "field count")
        .when(reduce(or_, invalid_ids), "bad id")
        .when(reduce(or_, too_long, lit(False)), "too long")
    )
