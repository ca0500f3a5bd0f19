"""File formats for stored tables."""

from collections.abc import Mapping
from typing import NamedTuple
from uuid import uuid4


class FileFormat(NamedTuple):
    """A Spark data source with the read and write options for a lossless round trip."""

    name: str
    read_options: Mapping[str, str]
    write_options: Mapping[str, str]


PARQUET = FileFormat("parquet", {}, {"compression": "zstd"})

_CSV_DIALECT = {"header": "true", "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}

# Quotes are escaped by doubling. An empty field is null and "" is an empty string.
CSV = FileFormat(
    "csv",
    read_options={
        **_CSV_DIALECT,
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        # Spark applies `nullValue` even to quoted strings, so use a sentinel that never occurs.
        "nullValue": uuid4().hex,
    },
    write_options={
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Multiline CSV files are not splittable, so keep each one small.
        "maxRecordsPerFile": "1000000",
    },
)
