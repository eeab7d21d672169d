from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from lanewise.schema import (
    EVENTS,
    FEEDS,
    LANDING_AUDIT,
    ORDER_LINES,
    ORDERS,
    STAGING_QUARANTINE,
)
from lanewise.sources.feeds import FeedFolder, InvalidFeedError
from lanewise.warehouse.staging import land_drops
from tests.support import to_multiset, day, event, line, order, values


def test_relanding_overwrites_only_matching_feed_and_run_date(spark, store, folder):
    land_drops(
        store,
        FeedFolder(spark, folder(order(1), line(1), order(2, run_date="2025-01-07"))),
    )
    corrected_dir = folder(order(3), order(4, run_date="2025-01-07"))
    land_drops(store, FeedFolder(spark, corrected_dir), [day("2025-01-06")])
    assert values(store.read(ORDERS), "order_id", "day(run_date)") == [(2, 7), (3, 6)]
    assert store.read(ORDER_LINES).count() == 1


def test_length_limit_counts_characters_and_landing_is_idempotent(spark, store, folder):
    max_length_city = "𝔘" * 80
    too_long_city = "x" * 80 + " "
    rows = [
        event(n, "AT_HUB", "2025-01-06 11:00", event_city=city)
        for n, city in enumerate([max_length_city, too_long_city])
    ]
    feed_folder = FeedFolder(spark, folder(*rows, *rows))
    for _ in range(2):
        land_drops(store, feed_folder)
        assert values(store.read(EVENTS), "event_city") == [(max_length_city,)]
        quarantined = values(
            store.read(STAGING_QUARANTINE), "event_city", "run_date", "reason"
        )
        assert quarantined == [
            (too_long_city, day("2025-01-06"), "too_long:event_city")
        ]
        assert values(store.read(LANDING_AUDIT)) == [
            (EVENTS.name, day("2025-01-06"), 4, 2, 1, 1)
        ]


def test_null_in_required_column_aborts_all_feeds(spark, store, folder):
    with pytest.raises(InvalidFeedError, match="stg_order_lines has nulls in sku"):
        land_drops(store, FeedFolder(spark, folder(order(1), line(1, sku=None))))
    assert store.is_blank(ORDERS)


def test_missing_column_aborts_landing(spark, store, folder):
    input_dir = folder(event(1, "AT_HUB", "2025-01-06 11:00"))
    file = f"{input_dir}/{EVENTS}.parquet"
    pq.write_table(pq.read_table(file).drop_columns("event_city"), file)
    with pytest.raises(InvalidFeedError, match="lacks the columns event_city"):
        land_drops(store, FeedFolder(spark, input_dir))


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_formats_return_same_rows_as_parquet(
    spark, awkward_dir, tmp_path, file_format
):
    parquet_source = FeedFolder(spark, awkward_dir)
    text_source = FeedFolder(spark, str(tmp_path), file_format)
    options = {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    options["timestampNTZFormat"] = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    for feed in FEEDS:
        parquet_source.read(feed).write.save(
            f"{tmp_path}/{feed}.{file_format}", file_format, **options
        )
        text_source.check_columns(feed)
        assert to_multiset(text_source.read(feed).collect()) == to_multiset(
            parquet_source.read(feed).collect()
        )
