"""Runs over delivery folders written by hand. All names and figures are made up for the tests."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest

from feedmart.functions.fiscal import Period
from feedmart.jobs.drop_runs import FOLDER_LOADS, run_folders
from feedmart.jobs.runs import Curation
from feedmart.sources.files import BOM, read_export

COMMERCE = (
    "Program FiscalYear FiscalQuarter partner SubscriberId Lcid CountryName Region CrossSell_Manufacturer Level_1 Level_2 Level_3"
    " Level_4 ActionContext Logos_served Hover_impression Hover_rate View_details Add_to_cart Add_to_cart_qty Add_to_cart_qty_base"
).split()
LOOKUPS = {
    "partner_map": ("partner_pre_aggregated string, partner_name_aggregated string, partner_type string, account_type string", [("Shop", "Shops", "Retail", "Gold"), ("Shop", "Shops", "Retail", "Old")]),
    "locale_map": ("Lcid bigint", [(1033,)]),
    "geo_map": ("country_name string, region_name string", [("USA", "NA")]),
    "price_map": ("concat string, price string", [("OS10", "$1,000.50")]),
    "campaign_topic_map": ("Asset string, campaign_name string, campaign_topic string, true_name string", [("Deck", "Camp", "Topic", "xxx")]),
    "asset_code_map": ("Concat string, downloadtype string, code string", [("PDFDeck", "PDF", "C1")]),
}


def commerce(partner: str, subscriber: str, logos: int, qty: int = 0) -> str:
    given = {"Program": "Prog", "FiscalYear": 2024, "partner": partner, "SubscriberId": subscriber, "Lcid": 1033, "CountryName": "USA", "Level_1": "OS", "Level_2": "10", "Logos_served": logos, "Add_to_cart_qty": qty}
    return "\t".join(str(given.get(c, "")) for c in COMMERCE)


def put(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")


@pytest.fixture()
def drops(spark, scratch) -> Path:
    for name, (schema, rows) in LOOKUPS.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/tables/{name}.parquet")
    root = Path(scratch) / "drops"
    header = "\t".join(COMMERCE)
    put(root / "1-2024/commerce_feed-1.tsv", BOM + header, commerce("Shop", "a", 5, 2), commerce("1World test", "b", 9))
    put(root / "1-2024/commerce_feed-2.tsv", header, commerce("Other", "c", 7))
    put(root / "2-2024/commerce_feed.tsv", header, commerce("", "nameless", 1001), commerce("", "small", 1000), commerce("Other", "c", 1))
    put(root / "1-2024/asset_event_feed.tsv", "SubscriberName\tDownloadType\tAsset\tTopicId\tTopicName\tTopicSource\tParentTopicName\tLevel2Name\tEventCount", "s\tPDF\tDeck\tn\tt\tShop\tp\tl\t3")
    urls = "mfr_name\tSponsor\tClearMfPn\taccess_country_name\trequested_language\tpartner_name\tUrl\ttemplate\tInj"
    put(root / "1-2024/injection_url_feed.tsv", urls, "m\ts\tp1\tUSA\ten\tShop\tfirst\tt\t1", "m\ts\tp1\tUSA\ten\tShop\tsecond\tt\t2")
    put(root / "2-2024/injection_url_feed.tsv", urls, "m\ts\tp1\tUSA\ten\tShop\tthird\tt\t3", 'm\ts\tp2\tUSA\ten\tShop\t"a ""b""\nc"\tt\t4')
    put(root / "1-2024/sis_feed.tsv", "month\tpn\tnote", "7\t007\tx")
    put(root / "2-2024/sis_feed.tsv", "pn\tmonth\textra", "008\t8\ty")
    put(root / "2-2024/commerce_feed_old.tsv", "not\tours", "1\t2")
    put(root / "2-2024/readme.txt", "hello")
    put(root / "notes/commerce_feed.tsv", header, commerce("Shop", "z", 1))
    return root


def loads(*names: str):
    return [x for x in FOLDER_LOADS if x.name in names]


def counted(df) -> dict:
    return {(r.load, r.load_period): (r.stage_rows, r.history_rows) for r in df.collect()}


def test_files_find_their_loads_and_histories_last(spark, scratch, drops):
    chosen = loads("commerce_monthly_load", "asset_event_monthly_load", "injection_url_history", "sis_feed_load", "os_campaign_load")
    names = spark.createDataFrame([("nameless", "Shop"), (None, "Nobody")], "SubscriberId string, partner string")
    run = lambda *months, **more: counted(run_folders(spark, str(drops), f"{scratch}/tables", f"{scratch}/out", [Period(2024, m) for m in months], loads=chosen, **more))
    # The partner listed twice in the lookup repeats its row.
    first = {("commerce_monthly_load", 202401): (3, 3), ("asset_event_monthly_load", 202401): (1, 1), ("injection_url_history", 202401): (2, 1), ("sis_feed_load", 202401): (1, 1)}
    assert run(1, curation=Curation(sponsor="Sponsor & Co")) == first
    second = {("commerce_monthly_load", 202402): (1, 4), ("injection_url_history", 202402): (2, 2), ("sis_feed_load", 202402): (1, 2)}
    assert run(2) == second
    out = f"{scratch}/out"
    audit = spark.read.parquet(f"{out}/commerce_monthly_load/missing_partners").collect()
    assert [(r.SubscriberId, r.Logos_served, r.load_period) for r in audit] == [("nameless", 1001, 202402)]
    assert [r["Campaign Sponsor"] for r in spark.read.parquet(f"{out}/asset_event_monthly_load/bi").collect()] == ["Sponsor & Co"]
    assert sorted(r.Url for r in read_export(spark, f"{out}/injection_url_history/history_export").collect()) == ['a "b"\nc', "first"]
    sis = spark.read.option("mergeSchema", "true").parquet(f"{out}/sis_feed_load/raw")
    assert sorted((r.load_period, r.month, r.pn, r.note, r.extra) for r in sis.collect()) == [(202401, 7, "007", "x", None), (202402, 8, "008", None, "y")]

    assert run(1, 2) == first | second
    assert run(2, curation=Curation({"commerce_feed": names}))["commerce_monthly_load", 202402] == (3, 6)


def test_a_failing_load_stops_no_other(spark, scratch, drops):
    put(drops / "1-2024/ar_urls.tsv", "pn\tpartner\tUrl", "1\tShop\tu")
    put(drops / "1-2024/gated_download_feed.tsv", "TopicId\tTopicName\tcountry\tLanguageName\tpartner_name\tdownload", "node:ms:5\tt\tUSA\ten\tShop\tmany")
    got = counted(run_folders(spark, str(drops), f"{scratch}/tables", f"{scratch}/out", loads=loads("gated_download_load", "ar_url_load")))
    assert got == {("gated_download_load", 202401): (None, None), ("ar_url_load", 202401): (1, 1)}
