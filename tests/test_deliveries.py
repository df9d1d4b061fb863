"""Deliveries and their rows, on small feeds worked out by hand. All names are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedmart.jobs import deliveries
from feedmart.plans.runner import FeedStore
from feedmart.sources.tables import FEEDS, LOOKUPS
from feedmart.streaming import totals as streaming
from feedmart.streaming.totals import campaign_totals, feed_stream, keep_totals
from frames import assert_same

DAY = dt.datetime(2024, 1, 1)


def frame(spark, name: str, rows: list[dict]):
    columns = (FEEDS | LOOKUPS)[name]
    schema = ", ".join(f"`{c}` {t}" for c, t in columns.items())
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema)


def commerce(day: int, folder: str, partner: str | None, logos: int, subscriber: str = "s", program: str | None = "P", country: str | None = "USA") -> dict:
    return {"drop_folder": folder, "drop_time": DAY + dt.timedelta(day), "partner": partner, "Logos_served": logos, "SubscriberId": subscriber, "Program": program, "CountryName": country, "Level_1": "OS", "Add_to_cart_qty": 1}


# The second delivery of 1-2024 replaces the first; 3-2024 holds only rows that no load keeps.
FEED = [
    commerce(1, "1-2024", "Shop", 5), commerce(1, "1-2024", "Twice", 7), commerce(1, "1-2024", None, 2000, "nameless"),
    commerce(2, "2-2024", "Shop", 11), commerce(2, "2-2024", "1W test", 1), commerce(2, "2-2024", "Shop", 1, program=None),
    commerce(3, "1-2024", "Shop", 6), commerce(3, "1-2024", None, 3000, "nameless"), commerce(3, "1-2024", "Shop", 1, program="x PLEASE_CHECK"),
    commerce(3, "3-2024", None, 1, country=None), commerce(3, "3-2024", None, 1),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    out = str(tmp_path_factory.mktemp("deliveries"))
    twice = {"partner_pre_aggregated": "Twice", "partner_type": "Retail"}
    tables = {
        "commerce_feed": FEED, "campaign_event_feed": [], "asset_event_feed": [], "inline_extract": [],
        "partner_map": [twice, twice], "locale_map": [{"Lcid": None}], "geo_map": [{"country_name": "USA"}], "price_map": [{"concat": "OS", "price": "$1,000.25"}],
        "product_map": [], "campaign_topic_map": [], "asset_code_map": [],
    }
    for name, rows in tables.items():
        frame(spark, name, rows).write.parquet(f"{out}/{name}.parquet")
    return out


def test_history_after_each_delivery(spark, root):
    got = {(r.drop_folder, (r.drop_time - DAY).days): (r.periods, r.row_count, r.logos_served, float(r.total_revenue)) for r in deliveries.history_as_of_delivery(spark, root).collect()}
    # The partner listed twice counts twice.
    last = (3, 2, 17, 2000.5)
    assert got == {("1-2024", 1): (1, 3, 19, 3000.75), ("2-2024", 2): (2, 4, 30, 4001.0), ("1-2024", 3): last, ("3-2024", 3): last}
    then = deliveries.commerce_as_of(spark, root, DAY + dt.timedelta(2))
    assert sorted((r.load_period, r["Logos Served"]) for r in then.collect()) == [(202401, 5), (202401, 7), (202401, 7), (202402, 11)]


def test_every_row_is_accounted_for(spark, root):
    got = {r.load_period: tuple(r)[2:] for r in deliveries.load_reconciliation(spark, root).collect()}
    assert got == {202401: (6, 3, 1, 0, 1, 0, 1), 202402: (3, 0, 0, 1, 1, 0, 1), 202403: (2, 0, 2, 0, 0, 0, 0)}


def test_restatement_replaces_both_histories(spark, root, scratch):
    store = FeedStore(spark, f"{scratch}/commerce")
    names = spark.createDataFrame([("nameless", "Twice"), ("nameless", "Zoo"), (None, "Nobody"), ("s", None)], "SubscriberId string, partner string")
    got = {r.load_period: tuple(r)[1:] for r in deliveries.restate_commerce(spark, root, names, store).collect()}
    assert got == {202401: (1, 3, 6, 6006, 1, 0), 202402: (1, 1, 11, 11, 0, 0), 202403: (0, 0, 0, 0, 0, 0)}
    for history in (store.raw, store.bi):
        assert sorted(r["Logos Served"] for r in history.read().collect()) == [6, 11, 3000, 3000]


def event(day: int, folder: str, name: str | None, shown: int | None) -> dict:
    return {"drop_folder": folder, "drop_time": DAY + dt.timedelta(day), "campaignname": name, "campaign_impressions": shown, "click_through": 1}


def test_totals_of_a_stream_in_any_order_and_after_stops(spark, scratch):
    rng = random.Random(7)
    rows = [event(day, f"{month}-2024", rng.choice(["a", "b", "b ", None]), rng.choice([None, 1, 50])) for month in range(1, 5) for day in rng.sample(range(9), 1 + month % 3) for _ in range(12)]
    rows.append(event(20, "9-2024", "only", None))
    rng.shuffle(rows)
    place, totals, checkpoint = (f"{scratch}/{x}" for x in ("feed", "totals", "checkpoint"))
    for i in range(0, len(rows), 17):
        frame(spark, "campaign_event_feed", rows[i : i + 17]).coalesce(1).write.mode("append").parquet(place)
        if i % 2 == 0:  # the stream stops and resumes between arrivals
            keep_totals(feed_stream(spark, place, files_per_batch=1), totals, checkpoint).awaitTermination()
        latest = {}
        for r in rows[: i + 17]:
            latest[r["drop_folder"]] = max(r["drop_time"], latest.get(r["drop_folder"], DAY))
    keep_totals(feed_stream(spark, place, files_per_batch=2), totals, checkpoint).awaitTermination()
    want = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        if r["drop_time"] == latest[r["drop_folder"]]:
            sums = want[202400 + int(r["drop_folder"].split("-")[0]), r["campaignname"], r["drop_time"]]
            for k, n in enumerate((1, r["campaign_impressions"] or 0, 1)):
                sums[k] += n
    got = {tuple(r)[:3]: list(r)[3:] for r in campaign_totals(spark, totals).collect()}
    assert got == want


def test_a_batch_that_runs_again_replaces_its_sums(spark, scratch):
    place, totals = f"{scratch}/feed", f"{scratch}/totals"
    frame(spark, "campaign_event_feed", [event(1, "1-2024", "a", 5)] * 3).write.parquet(place)
    for checkpoint in ("first", "second"):  # the second start knows nothing of the first, as after a lost commit
        keep_totals(feed_stream(spark, place), totals, f"{scratch}/{checkpoint}").awaitTermination()
    assert [(r.row_count, r.impressions) for r in campaign_totals(spark, totals).collect()] == [(3, 15)]
    assert campaign_totals(spark, totals).where(F.col("load_period") == 202401).count() == 1


def test_streamed_totals_match_statement(spark, sf001):
    statement = Path(streaming.__file__).with_name("live_campaign_totals.sql").read_text()
    assert_same(streaming.live_campaign_totals(spark, sf001), sf001, statement)
