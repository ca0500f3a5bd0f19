"""Small raw tables for tests. All names, IDs and amounts are synthetic."""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealprism.functions.dates import day_range
from dealprism.operators.rowsets import create_small_dataframe
from dealprism.sources.raw import Sources
from dealprism.sources.schemas import (
    ARCHIVED_PAGES,
    ASSIGNMENTS,
    CLICKS,
    DEAL_ATTRIBUTES,
    DEALS,
    INPUT_SCHEMAS,
    ORDER_EVENTS,
    ORDER_MASTER,
    RECENT_PAGES,
    WIDGETS,
)

# Rows by table name. Omitted tables are treated as empty, and `loaded_at` is optional in each row.
Tables = dict[str, list[tuple]]

DAY = date(2015, 7, 31)
DAY_BEFORE = date(2015, 7, 30)
NOON = datetime(2015, 7, 31, 12)

# One day of data covering every business rule in the report.
ONE_DAY: Tables = {
    CLICKS: [
        (1, DAY, "A", 0),
        (1, DAY, "A", 0),
        (1, DAY, "B", 0),
        (2, DAY, None, 0),
        (3, DAY, "A", 1),
        (4, DAY, "A", 0),
        (5, DAY, None, 0),
        (6, DAY_BEFORE, "A", 0),
        (7, DAY, "C", 0),
    ],
    RECENT_PAGES: [
        *((view_id, DAY, "browse", "featured") for view_id in (1, 2, 3, 7)),
        *((view_id, DAY, "search", "query-search") for view_id in (4, 5)),
        *((6, day, "home", None) for day in (DAY, DAY_BEFORE)),
    ],
    ARCHIVED_PAGES: [(1, DAY, "browse", "stale")],
    ORDER_EVENTS: [
        (1, DAY, 1, 100),
        (2, DAY, 1, 200),
        (2, DAY, 1, None),
        (5, DAY, 1, 300),
        (2, DAY, 2, 400),
        (7, DAY_BEFORE, 1, 100),
    ],
    WIDGETS: [
        *((DAY, view_id, "d1", "deal") for view_id in (1, 1, 2, 3, 4, 5, 6, 7)),
        *((DAY, 1, permalink, "deal") for permalink in ("d3", "d4", "d9")),
        (DAY, 1, "d2", "banner"),
        (DAY, 2, "d2", "deal"),
        (DAY, 7, "d3", "deal"),
    ],
    DEALS: [(1, "d1"), (2, "d2"), (3, "d3"), (4, "d4")],
    DEAL_ATTRIBUTES: [(1, "Food"), (2, None), (3, "Spa")],
    ORDER_MASTER: [
        (100, 10, 4, 8, 3, 1),
        (200, 20, 8, 16, 6, 2),
        (300, 5, None, 4, 1, 1),
    ],
}

TWO_DAYS: Tables = {
    **ONE_DAY,
    WIDGETS: [*ONE_DAY[WIDGETS], (DAY_BEFORE, 6, "d1", "deal")],
}

# Edge cases for string comparison, sorting and quoting.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "null",
    'a,"b"',
    "a\\b",
    "two\nlines\r\n",
    "\ttab",
    "é",
    "é",
    "週末",
]

_MESSY_DAYS = [
    None,
    date(1970, 1, 1),
    *map(date.fromisoformat, ("2014-08-31", "2014-09-01", "2014-12-31", "2015-01-01")),
    *day_range(date(2015, 7, 17), date(2015, 7, 26)),
    *map(date.fromisoformat, ("2015-07-30", "2015-07-31", "2015-08-14")),
]
_SKEWED_DAY = date(2015, 7, 26)
_CATCH_ALL_KEY = 0


def make_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema such as 'id int, name string'."""
    return create_small_dataframe(spark, rows, StructType.fromDDL(schema))


def make_sources(spark: SparkSession, tables: Tables) -> Sources:
    """Create a Sources instance backed by in-memory raw tables."""

    def load_table(name: str) -> DataFrame:
        return create_small_dataframe(
            spark,
            _add_default_loaded_at(name, tables.get(name, [])),
            INPUT_SCHEMAS[name],
        )

    return Sources(spark, load_table)


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    """Write rows of one raw table as a Parquet file."""
    schema = to_arrow_schema(INPUT_SCHEMAS[table])
    records = [
        dict(zip(schema.names, row)) for row in _add_default_loaded_at(table, rows)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(output_dir: Path, tables: Tables) -> str:
    """Write all raw tables to a directory and return its path."""
    for table in INPUT_SCHEMAS:
        write_rows(output_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(output_dir)


def generate_messy_tables(seed: int, num_views: int = 700) -> Tables:
    """Generate tables with nulls, duplicates, edge-case strings, late-arriving rows and key skew."""
    rng = random.Random(seed)
    choice = rng.choice
    permalinks = [
        *(f"deal-{i}" for i in range(40)),
        *EDGE_CASE_TEXTS,
        "DEAL-1",
        "deal-1 ",
    ]
    campaigns = (
        [None] * 9
        + ["spring"] * 6
        + ["Spring", " spring ", "NO CAMPAIGN", *EDGE_CASE_TEXTS]
    )
    headers = (
        ["front"] * 5 + ["query-search", None] * 2 + ["Query-Search ", "", 'x,"y"\n']
    )
    deals = [
        *enumerate(permalinks, start=1),
        (70, None),
        *((71, permalink) for permalink in permalinks[:2]),
    ]
    deals = [
        *deals[:30],
        *deals[33:],
        *((deal_key + 1, permalink) for deal_key, permalink in deals[10:16]),
    ]
    deals += [(_CATCH_ALL_KEY, f"deal-{i}") for i in range(35, 75)]
    tables: Tables = {table: [] for table in INPUT_SCHEMAS}
    tables[DEALS] = deals + rng.sample(deals, 8)
    tables[DEAL_ATTRIBUTES] = [
        (deal_key, choice(["Food", "Food", "food ", "Spa", None]))
        for deal_key in range(75)
        for _ in range(2 if deal_key < 3 else choice([0, 1, 1, 1, 2]))
    ]

    def add_rows(table: str, day: date | None, *values, nullable_from: int = 0) -> None:
        row = [
            *values[:nullable_from],
            *(choice([value] * 40 + [None]) for value in values[nullable_from:]),
        ]
        for _ in range(choice([1] * 8 + [2])):
            load_delay = timedelta(
                days=choice([0] * 16 + [-1, 2, 7, 8, 20]), hours=rng.randrange(24)
            )
            tables[table].append(
                (*row, datetime.combine(day or DAY, time()) + load_delay)
            )

    for i in range(num_views):
        view_id, day = choice([i] * 9 + [0]), choice(_MESSY_DAYS + [_SKEWED_DAY] * 5)
        for _ in range(choice([0, 1, 1, 1, 2, 3])):
            add_rows(
                CLICKS,
                day,
                view_id,
                day,
                choice(campaigns),
                choice([0] * 8 + [1, 2]),
                nullable_from=1,
            )
        for page_table in (RECENT_PAGES, ARCHIVED_PAGES):
            for _ in range(choice([0, 1, 1, 1, 1, 2])):
                add_rows(
                    page_table,
                    day,
                    view_id,
                    day,
                    choice(["browse", "home"]),
                    choice(headers),
                    nullable_from=1,
                )
        for _ in range(rng.randrange(7)):
            deal_key, permalink = choice(
                [deals[0], choice(deals), (_CATCH_ALL_KEY, choice(permalinks))]
            )
            add_rows(
                WIDGETS,
                day,
                day,
                view_id,
                permalink,
                choice(["deal"] * 12 + ["DEAL ", "banner"]),
            )
            for _ in range(choice([0, 0, 0, 1, 1, 2])):
                order_id = choice([None, 1, rng.randrange(400), rng.randrange(400)])
                order_date = day and day + timedelta(choice([0] * 8 + [1, 7, 8]))
                add_rows(
                    ORDER_EVENTS,
                    order_date,
                    view_id,
                    order_date,
                    choice([deal_key] * 5 + [71]),
                    order_id,
                )
    for _ in range(500):
        amounts = (Decimal(rng.randrange(-500, 9000)) / 100 for _ in range(4))
        order_id = rng.randrange(420)
        add_rows(
            ORDER_MASTER,
            choice(_MESSY_DAYS),
            order_id,
            *amounts,
            choice([1, 2, -1]),
            nullable_from=1,
        )
    for view_id, day, *_ in tables[CLICKS]:
        arm = choice(["campaign", "holdout"] * 9 + ["Holdout "])
        add_rows(
            ASSIGNMENTS,
            day,
            view_id,
            day,
            choice(["spring"] * 5 + ["Spring", ""]),
            arm,
            nullable_from=1,
        )
    return tables


def _add_default_loaded_at(table: str, rows: list[tuple]) -> list[tuple]:
    num_columns = len(INPUT_SCHEMAS[table])
    return [(*row, NOON)[:num_columns] for row in rows]
