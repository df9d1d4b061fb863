"""Campaign feeds: banner events per subscriber and asset downloads.

Events: override listed subscribers, audit high-traffic partnerless rows,
drop partnerless rows, repair the registered country, then enrich from the
campaign lookup (by campaign name), geo (by repaired country) and partner
lookups, and swap in the campaign's true name. The BI history restates
country aliases over all its periods.

Assets: drop the sandbox subscriber, key each download by type and asset,
enrich from the campaign lookup (by asset) and the asset-code lookup.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions import filters, fiscal, repair, text
from feedmart.operators import layout as L
from feedmart.operators.layout import col
from feedmart.operators.lookups import Lookup, enrich

PERIOD = "load_period"
AUDIT_THRESHOLD = 1000

EVENT_STAGE_LAYOUT: L.Layout = [
    ("FiscalYear", "int"),
    ("Month of FiscalYear", "string"),
    ("Month", "string"),
    ("Campaign Topic", "string"),
    ("Campaign Name", "string"),
    ("Banner", "string"),
    ("Partner Name", "string"),
    ("Region", "string"),
    ("Country Name", "string"),
    ("Locale Name", "string"),
    ("Registration URL", "string"),
    ("Impressions", "bigint"),
    ("Click Throughs", "bigint"),
    ("Contact Us", "bigint"),
    ("Buy Now", "bigint"),
    ("Contact Us Submit", "int"),
    ("Microsite Click-withins", "bigint"),
    ("Campaign Code", "string"),
    ("Partner Type", "string"),
    ("Change if 1", "string"),
    ("Partner Name (Aggregated)", "string"),
]

EVENT_BI_LAYOUT: L.Layout = [
    ("FiscalYear", "int"),
    ("Month of FiscalYear", "string"),
    ("Month", "string"),
    ("Campaign Topic", "string"),
    ("MNA Hierarchy", "string"),
    ("Campaign Name", "string"),
    ("Partner Name", "string"),
    ("Country Stage", "string"),
    ("Region", "string"),
    ("Country Name", "string"),
    ("Status", "string"),
    ("Registered Date", "string"),
    ("Partner Type", "string"),
    ("Locale Name", "string"),
    ("WeekNum", "string"),
    ("Impressions", "bigint"),
    ("MonthNum", "int"),
    ("Week Number", "string"),
    ("Week End Date", "string"),
    ("Click Throughs", "bigint"),
    ("Contact Us", "bigint"),
    ("Buy Now", "bigint"),
    ("Total Downloads", "string"),
    ("Microsite Click-withins", "bigint"),
]

EVENT_RENAMES = {
    "campaignname": "Campaign Name",
    "banner_size": "Banner",
    "partner_name": "Partner Name",
    "LanguageName": "Locale Name",
    "registered_country": "Country Name",
    "registered_url": "Registration URL",
    "campaign_impressions": "Impressions",
    "click_through": "Click Throughs",
    "contact_us": "Contact Us",
    "buy_now": "Buy Now",
    "click_within": "Microsite Click-withins",
}


def event_audit(feed: DataFrame, overrides: Mapping[str, Mapping[str, str]] | None = None) -> DataFrame:
    """Partnerless event rows above the impression threshold, before any filter."""
    df = repair.override_by_key(feed, "SubscriberId", overrides)
    return filters.audit_missing_names(
        df, "partner_name", "campaign_impressions", AUDIT_THRESHOLD,
        [PERIOD, "partner_name", "SubscriberId", "campaign_impressions"],
    )


def event_stage(
    feed: DataFrame,
    campaign: Lookup | DataFrame,
    geo: Lookup | DataFrame,
    partner: Lookup | DataFrame,
    overrides: Mapping[str, Mapping[str, str]] | None = None,
    aliases: Mapping[str, str] = repair.COUNTRY_ALIASES,
) -> DataFrame:
    """Campaign-event stage rows (``load_period`` plus the report layout)."""
    p = col(PERIOD)
    df = repair.override_by_key(feed, "SubscriberId", overrides)
    df = filters.require_value(df, "partner_name")
    df = L.with_exact(df, {
        "registered_country": repair.repaired_country(col("registered_country"), col("country"), aliases),
        "FiscalYear": fiscal.period_year(p),
        "Month of FiscalYear": text.guard_text(fiscal.fiscal_label(p), "formula"),
        "Month": fiscal.month_abbr(p),
    })
    df = enrich(df, campaign, "campaignname", "campaign_name", {
        "campaign_topic": "Campaign Topic", "true_name": "__true_name",
    })
    df = enrich(df, geo, "registered_country", "country_name", {"region_name": "Region"})
    df = enrich(df, partner, "partner_name", "partner_pre_aggregated", {"partner_type": "Partner Type"})
    df = L.with_exact(df, {
        "campaignname": repair.prefer_mapped_name(col("campaignname"), col("__true_name")),
        "Partner Type": repair.default_unmapped(col("Partner Type")),
        "Contact Us Submit": F.lit(0),
        "Campaign Code": F.lit(""),
        "Change if 1": F.lit(""),
        "Partner Name (Aggregated)": F.lit(""),
    })
    df = L.rename_columns(df, EVENT_RENAMES)
    return L.project_layout(df, [(PERIOD, "int"), *EVENT_STAGE_LAYOUT])


def event_bi(stage_rows: DataFrame) -> DataFrame:
    """Campaign-event BI rows for one or more periods (label unguarded)."""
    blanks = {c: F.lit("") for c in (
        "MNA Hierarchy", "Country Stage", "Status", "Registered Date", "WeekNum",
        "Week Number", "Week End Date", "Total Downloads",
    )}
    df = L.with_exact(stage_rows, {
        **blanks,
        "MonthNum": fiscal.period_month(col(PERIOD)),
        "Month of FiscalYear": text.unguard_text(col("Month of FiscalYear")),
    })
    return L.project_layout(df, [(PERIOD, "int"), *EVENT_BI_LAYOUT])


def restate_history(bi_history: DataFrame, aliases: Mapping[str, str] = repair.COUNTRY_ALIASES) -> DataFrame:
    """Apply the country aliases to a whole BI history; regions are not looked up again."""
    return L.with_exact(bi_history, {"Country Name": repair.canonicalize_values(col("Country Name"), aliases)})


ASSET_STAGE_LAYOUT: L.Layout = [
    ("Month", "string"),
    ("Fiscal Year", "int"),
    ("DisplayMonth", "string"),
    ("eventcount", "bigint"),
    ("Partner Name", "string"),
    ("countryname", "string"),
    ("countrystage", "string"),
    ("region", "string"),
    ("partnertype", "string"),
    ("Asset Type", "string"),
    ("Asset Name", "string"),
    ("Partner Type", "string"),
    ("Asset Topic", "string"),
    ("Asset Sub", "string"),
    ("Asset Sub-Topic", "string"),
    ("2nd Level Sub-Topic", "string"),
    ("Asset Code", "string"),
    ("d", "string"),
]

ASSET_BI_LAYOUT: L.Layout = [
    ("month", "string"),
    ("year", "int"),
    ("Month_Num", "int"),
    ("DisplayMonth", "string"),
    ("eventcount", "bigint"),
    ("Partner Name", "string"),
    ("countryname", "string"),
    ("countrystage", "string"),
    ("region", "string"),
    ("partnertype", "string"),
    ("Asset Type", "string"),
    ("Asset Name", "string"),
    ("Campaign Sponsor", "string"),
    ("Partner Type", "string"),
    ("Asset Topic", "string"),
    ("Asset Sub", "string"),
    ("Asset Sub-Topic", "string"),
    ("2nd Level Sub-Topic", "string"),
    ("Asset Code", "string"),
]

ASSET_RENAMES = {
    "TopicName": "Asset Sub",
    "TopicSource": "Partner Name",
    "ParentTopicName": "partnertype",
    "Asset": "Asset Name",
    "EventCount": "eventcount",
    "Level2Name": "2nd Level Sub-Topic",
}


def asset_stage(
    feed: DataFrame,
    campaign: Lookup | DataFrame,
    asset_code: Lookup | DataFrame,
    sandbox: str = filters.SANDBOX_SUBSCRIBER,
) -> DataFrame:
    """Asset-event stage rows (``load_period`` plus the report layout).

    The label is stored plain; the spreadsheet export pads and guards it once.
    """
    p = col(PERIOD)
    df = filters.exclude_value(feed, "SubscriberName", sandbox)
    df = L.with_exact(df, {
        "Fiscal Year": fiscal.period_year(p),
        "Month": fiscal.fiscal_label(p),
        "DisplayMonth": fiscal.month_name(p),
        "d": text.strict_key([col("DownloadType"), col("Asset")]),
        "Partner Type": col("ParentTopicName"),
    })
    df = enrich(df, campaign, "Asset", "Asset", {
        "campaign_topic": "Asset Topic", "campaign_name": "Asset Sub-Topic",
    })
    df = enrich(df, asset_code, "d", "Concat", {"downloadtype": "Asset Type", "code": "Asset Code"})
    df = L.with_exact(df, {"countryname": F.lit(""), "countrystage": F.lit(""), "region": F.lit("")})
    df = L.rename_columns(df, ASSET_RENAMES)
    return L.project_layout(df, [(PERIOD, "int"), *ASSET_STAGE_LAYOUT])


def asset_export_view(history: DataFrame) -> DataFrame:
    """Raw asset history for spreadsheets: label padded to six characters, guarded once."""
    return L.with_exact(history, {"Month": text.guard_text(text.pad_label(text.unguard_text(col("Month"))), "formula")})


def asset_bi(stage_rows: DataFrame, sponsor: str = "") -> DataFrame:
    """Asset BI rows: plain label, integer month number, sponsor constant, no key."""
    df = L.rename_columns(stage_rows, {"Month": "month", "Fiscal Year": "year"})
    df = L.with_exact(df, {
        "Campaign Sponsor": F.lit(sponsor),
        "Month_Num": fiscal.period_month(col(PERIOD)),
    })
    return L.project_layout(df, [(PERIOD, "int"), *ASSET_BI_LAYOUT])


GATED_LAYOUT: L.Layout = [
    ("month num", "string"),
    ("Fiscal Year", "int"),
    ("Month", "string"),
    ("topic_id", "string"),
    ("topic_name", "string"),
    ("access_country_name", "string"),
    ("requested_language", "string"),
    ("partner_name", "string"),
    ("download", "bigint"),
]
GATED_BI_LAYOUT: L.Layout = [("fiscal year", "int") if n == "Fiscal Year" else (n, t) for n, t in GATED_LAYOUT]
TOPIC_PREFIX_CHARS = "node:ms:"


def gated_stage(feed: DataFrame, exact_prefix: bool = False) -> DataFrame:
    """Gated-content downloads: period stamped, topic ids stripped of their node prefix.

    By default any leading run of the prefix's characters is stripped, which
    is what existing histories hold (``node:ms:surface`` becomes ``urface``);
    ``exact_prefix`` strips the literal prefix once instead.
    """
    p = col(PERIOD)
    df = L.rename_columns(feed, {
        "TopicId": "topic_id", "TopicName": "topic_name",
        "country": "access_country_name", "LanguageName": "requested_language",
    })
    strip = text.strip_prefix if exact_prefix else text.strip_leading
    df = L.with_exact(df, {
        "Fiscal Year": fiscal.period_year(p),
        "Month": fiscal.month_abbr(p),
        "month num": fiscal.label_number(p),
        "topic_id": strip(col("topic_id"), TOPIC_PREFIX_CHARS),
    })
    return L.project_layout(df, [(PERIOD, "int"), *GATED_LAYOUT])


def gated_bi(stage_rows: DataFrame) -> DataFrame:
    """Gated BI rows: the stage with the year column renamed."""
    df = L.rename_columns(stage_rows, {"Fiscal Year": "fiscal year"})
    return L.project_layout(df, [(PERIOD, "int"), *GATED_BI_LAYOUT])
