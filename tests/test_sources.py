"""Tests for source schema validation, page extract selection, filtering and normalization."""

from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dealprism.sources.raw import PageSource, read_source
from dealprism.sources.schemas import (
    ARCHIVED_PAGES,
    CLICKS,
    DEALS,
    RECENT_PAGES,
    SchemaMismatchError,
)
from tests.compare import assert_rows_equal
from tests.tables import DAY, make_sources


@pytest.mark.parametrize(
    "columns, complaint",
    [
        ({"deal_key": [1]}, "permalink should be string but is missing"),
        (
            {"deal_key": ["1"], "permalink": ["a"]},
            "deal_key should be bigint but is string",
        ),
    ],
)
def test_read_source_raises_on_missing_or_mistyped_column(
    spark, tmp_path, columns, complaint
):
    pq.write_table(pa.table(columns), tmp_path / f"{DEALS}.parquet")
    with pytest.raises(SchemaMismatchError, match=complaint):
        read_source(spark, str(tmp_path), DEALS)


def test_read_source_ignores_extra_columns_and_column_order(spark, tmp_path):
    columns = {"note": ["x"], "permalink": ["a"], "deal_key": [1]}
    pq.write_table(pa.table(columns), tmp_path / f"{DEALS}.parquet")
    assert_rows_equal(read_source(spark, str(tmp_path), DEALS), [(1, "a")])


def test_read_source_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=DEALS):
        read_source(spark, str(tmp_path), DEALS)


@pytest.mark.parametrize(
    "page_source, views",
    [
        (PageSource.BY_DAY, [10, 21]),
        (PageSource.ARCHIVE, [10, 11, 12]),
        (PageSource.RECENT, [20, 21, 22]),
    ],
)
def test_pages_are_read_from_selected_extract(spark, page_source, views):
    days = [date(2014, 12, 31), date(2015, 1, 1), None]
    tables = {
        extract: [
            (view_id, day, "home", None)
            for view_id, day in enumerate(days, first_view_id)
        ]
        for extract, first_view_id in ((ARCHIVED_PAGES, 10), (RECENT_PAGES, 20))
    }
    pages_df = make_sources(spark, tables).with_pages_from(page_source).pages
    assert_rows_equal(pages_df.select("page_view_id"), zip(views))


def test_loaded_before_is_exclusive_and_loaded_since_is_inclusive(spark):
    cutoff = datetime(2015, 8, 1)
    clicks = [
        (1, DAY, None, 0, cutoff - timedelta(microseconds=1)),
        (2, DAY, None, 0, cutoff),
    ]
    sources = make_sources(spark, {CLICKS: clicks})
    assert_rows_equal(
        sources.loaded_before(cutoff).clicks.select("page_view_id"), [(1,)]
    )
    assert_rows_equal(
        sources.loaded_since(cutoff).clicks.select("page_view_id"), [(2,)]
    )


def test_text_normalization_lowercases_and_trims_only_trailing_spaces(spark):
    deals = [(1, " ÉA  "), (2, "B\t"), (3, "  "), (4, None)]
    normalized_df = make_sources(spark, {DEALS: deals}).case_blind().deals
    assert_rows_equal(normalized_df, [(1, " éa"), (2, "b\t"), (3, ""), (4, None)])
