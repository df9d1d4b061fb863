"""Inline-content feeds and the feeds shaped like them.

Each function takes the current rows of one feed (``load_period`` already
added) and returns its stage rows; BI functions take stage rows or a whole
raw history. All are projections, filters and broadcast lookups: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions import filters, fiscal, repair, text
from feedmart.operators import layout as L
from feedmart.operators.layout import col
from feedmart.operators.lookups import Lookup, enrich

PERIOD = "load_period"
AUDIT_THRESHOLD = 1000

Dim = Lookup | DataFrame

# ---------------------------------------------------------------- inline content

INLINE_STAGE_LAYOUT: L.Layout = [
    ("year", "int"),
    ("monthcalendarnum", "int"),
    ("nnmmm", "string"),
    ("monthnum", "int"),
    ("monthtext", "string"),
    ("mfr_name", "string"),
    ("pn", "string"),
    ("partner", "string"),
    ("program", "string"),
    ("access_country_name", "string"),
    ("requested_language", "string"),
    ("Impressions", "bigint"),
    ("Viewport", "bigint"),
    ("Interactions", "bigint"),
    ("Interacted", "bigint"),
    ("Account Type", "string"),
    ("Model", "string"),
    ("Category", "string"),
    ("Region", "string"),
]
INLINE_LOOKUP_COLUMNS = ("Account Type", "Model", "Category", "Region")
INLINE_BI_LAYOUT: L.Layout = [c for c in INLINE_STAGE_LAYOUT if c[0] not in INLINE_LOOKUP_COLUMNS]


def inline_stage(feed: DataFrame, partner: Dim, product: Dim, geo: Dim) -> DataFrame:
    """Inline-content stage rows: period parts, three lookups, no filter, no defaults."""
    p = col(PERIOD)
    df = L.drop_columns(feed, ["model"])
    df = L.with_exact(df, {
        "year": fiscal.period_year(p),
        "monthcalendarnum": fiscal.calendar_month(fiscal.period_month(p)),
        "nnmmm": fiscal.fiscal_label(p),
        "monthtext": fiscal.month_abbr(p),
        "monthnum": fiscal.period_month(p),
    })
    df = enrich(df, partner, "partner", "partner_pre_aggregated", {"account_type": "Account Type"})
    df = enrich(df, product, "pn", "PN", {"Model": "Model", "Product": "Category"})
    df = enrich(df, geo, "access_country_name", "country_name", {"region_name": "Region"})
    df = L.rename_columns(df, {
        "inline_content_impressions": "Impressions",
        "inline_content_viewport": "Viewport",
        "inline_content_interactions": "Interactions",
        "impression_w_interaction_all": "Interacted",
    })
    return L.project_layout(df, [(PERIOD, "int"), *INLINE_STAGE_LAYOUT])


def inline_bi(stage_rows: DataFrame) -> DataFrame:
    """Inline BI rows: the stage without lookup attributes, one row per stage row."""
    return L.project_layout(stage_rows, [(PERIOD, "int"), *INLINE_BI_LAYOUT])


# ---------------------------------------------------------------- injected content

XIS_STAGE_LAYOUT: L.Layout = [
    ("year", "int"),
    ("month", "int"),
    ("mm", "string"),
    ("mfr_name", "string"),
    ("pn", "string"),
    ("model", "string"),
    ("partner", "string"),
    ("Account", "string"),
    ("access_country_name", "string"),
    ("requested_language", "string"),
    ("inline_content_impressions", "bigint"),
    ("inline_content_viewport", "bigint"),
    ("inline_content_interactions", "bigint"),
    ("Url", "string"),
]
XIS_BI_LAYOUT: L.Layout = [c for c in XIS_STAGE_LAYOUT if c[0] != "Account"]


def xis_stage(feed: DataFrame, partner: Dim, product: Dim) -> DataFrame:
    """Injected-content stage rows: catalogue model replaces the extract's, internal partners dropped."""
    p = col(PERIOD)
    df = L.drop_columns(feed, ["model"])
    df = L.with_exact(df, {"year": fiscal.period_year(p), "mm": fiscal.fiscal_label(p)})
    df = enrich(df, partner, "partner", "partner_pre_aggregated", {"account_type": "Account"})
    df = enrich(df, product, "pn", "PN", {"Model": "model"})
    df = L.with_exact(df, {"mm": text.guard_text(text.pad_label(col("mm")), "formula")})
    df = filters.exclude_prefix(df, "partner", [filters.TEST_WORLD_PREFIX])
    return L.project_layout(df, [(PERIOD, "int"), *XIS_STAGE_LAYOUT])


def xis_purge(history: DataFrame) -> DataFrame:
    """The raw history without null or test-world partners, old periods included."""
    return filters.purge_history(history, "partner", [filters.TEST_WORLD_PREFIX])


def xis_keep() -> Column:
    """Rows the injected-content history keeps: a partner that is not a test-world one."""
    return col("partner").isNotNull() & ~filters.starts_with_any(col("partner"), [filters.TEST_WORLD_PREFIX])


def xis_bi(purged_history: DataFrame) -> DataFrame:
    """Injected-content BI rows from the purged history: model blanked, label unguarded."""
    df = L.with_exact(purged_history, {"model": F.lit(""), "mm": text.unguard_text(col("mm"))})
    return L.project_layout(df, [(PERIOD, "int"), *XIS_BI_LAYOUT])


# ---------------------------------------------------------------- device recommendations

DEVICE_LAYOUT: L.Layout = [
    ("month", "int"),
    ("year", "int"),
    ("Mon", "string"),
    ("program", "string"),
    ("access_country_name", "string"),
    ("requested_language", "string"),
    ("partner_name", "string"),
    ("skey", "string"),
    ("Account", "string"),
    ("mfr_name", "string"),
    ("product_sku", "string"),
    ("Product", "string"),
    ("Cross_Sell_SKU_Manufacturer", "string"),
    ("Cross_Sell_SKU_PN", "string"),
    ("Title", "string"),
    ("Price", "string"),
    ("impression", "bigint"),
    ("interaction", "bigint"),
    ("viewport", "bigint"),
    ("viewdetail", "bigint"),
    ("atc", "bigint"),
]


def device_stage(feed: DataFrame, partner: Dim, product: Dim) -> DataFrame:
    """Device-recommendation rows: period, partner account, product category, apostrophe label."""
    p = col(PERIOD)
    df = L.with_exact(feed, {
        "year": fiscal.period_year(p),
        "Mon": text.guard_text(fiscal.fiscal_label(p), "apostrophe"),
    })
    df = enrich(df, partner, "partner_name", "partner_pre_aggregated", {"account_type": "Account"})
    df = enrich(df, product, "product_sku", "PN", {"Product": "Product"})
    return L.project_layout(df, [(PERIOD, "int"), *DEVICE_LAYOUT])


# ---------------------------------------------------------------- console logos

CONSOLE_LAYOUT: L.Layout = [
    ("program", "string"),
    ("month", "int"),
    ("year", "int"),
    ("month_num", "int"),
    ("month_t", "string"),
    ("mfr_name", "string"),
    ("partner", "string"),
    ("pn", "string"),
    ("Mode", "string"),
    ("access_country_name", "string"),
    ("requested_language", "string"),
    ("Logos_served", "bigint"),
    ("Logos_interaction", "bigint"),
    ("Hover_impression", "bigint"),
    ("View_details", "bigint"),
    ("Add_to_cart", "bigint"),
]


def console_stage(feed: DataFrame, product: Dim) -> DataFrame:
    """Console-logo rows: fiscal year and month parts, catalogue model under ``Mode``."""
    p = col(PERIOD)
    df = L.with_exact(feed, {
        "year": fiscal.period_year(p),
        "month_num": fiscal.period_month(p),
        "month_t": fiscal.month_abbr(p),
    })
    df = enrich(df, product, "pn", "PN", {"Model": "Mode"})
    return L.project_layout(df, [(PERIOD, "int"), *CONSOLE_LAYOUT])


# ---------------------------------------------------------------- augmented reality

AR_STAGE_LAYOUT: L.Layout = [
    ("month", "int"),
    ("year", "int"),
    ("mfr_name", "string"),
    ("clean_mfr_pn", "string"),
    ("supplied_mfg_pn", "string"),
    ("Category", "string"),
    ("Product", "string"),
    ("Region", "string"),
    ("access_country_name", "string"),
    ("requested_language", "string"),
    ("partner_name", "string"),
    ("ActionName", "string"),
    ("asset", "string"),
    ("Program", "string"),
    ("Block", "string"),
    ("Mobile", "string"),
    ("interaction_count", "bigint"),
    ("viewport_all", "bigint"),
]
AR_BI_LAYOUT: L.Layout = [
    ("monthnum", "int"),
    ("year", "int"),
    ("Month", "string"),
    *[c for c in AR_STAGE_LAYOUT if c[0] not in ("month", "year", "Category", "Product", "Region")],
]


def ar_stage(feed: DataFrame, geo: Dim, product: Dim) -> DataFrame:
    """AR rows: region, category and model with defaults; internal partners dropped, partnerless kept."""
    df = L.drop_columns(feed, ["inline_content_impressions", "viewport"])
    df = L.with_exact(df, {"year": fiscal.period_year(col(PERIOD))})
    df = enrich(df, geo, "access_country_name", "country_name", {"region_name": "Region"})
    df = enrich(df, product, "clean_mfr_pn", "PN", {"Product": "Category", "Model": "__model"})
    df = L.rename_columns(df, {"mobile": "Mobile"})
    df = L.with_exact(df, {
        "Category": repair.default_unmapped(col("Category"), repair.OTHER),
        "Product": repair.default_unmapped(col("__model"), repair.UNMAPPED),
    })
    df = filters.exclude_prefix_keep_null(df, "partner_name", ["1W"])
    return L.project_layout(df, [(PERIOD, "int"), *AR_STAGE_LAYOUT])


def ar_bi(stage_rows: DataFrame) -> DataFrame:
    """AR BI rows: lookup attributes dropped, month renamed, plain label third."""
    df = L.rename_columns(stage_rows, {"month": "monthnum"})
    df = L.with_exact(df, {"Month": fiscal.fiscal_label(col(PERIOD))})
    return L.project_layout(df, [(PERIOD, "int"), *AR_BI_LAYOUT])


# ---------------------------------------------------------------- operating-system campaign

OS_STAGE_LAYOUT: L.Layout = [
    ("month_num", "int"),
    ("year", "int"),
    ("Month", "string"),
    ("program", "string"),
    ("access_country_name", "string"),
    ("requested_language", "string"),
    ("partner_name", "string"),
    ("mfr_name", "string"),
    ("product_sku", "string"),
    ("ActionContext", "string"),
    ("Account", "string"),
    ("Product", "string"),
    ("impression", "bigint"),
    ("interaction", "bigint"),
    ("viewport", "bigint"),
    ("Hover_impression", "bigint"),
    ("click", "bigint"),
    ("tab_navitation", "bigint"),
    ("feature_click", "bigint"),
]
OS_BI_LAYOUT: L.Layout = [c for c in OS_STAGE_LAYOUT if c[0] != "Product"]


def os_joined(feed: DataFrame, partner: Dim, product: Dim) -> DataFrame:
    """OS-campaign rows after enrichment and before the partner filter."""
    p = col(PERIOD)
    df = L.rename_columns(feed, {"month": "month_num"})
    df = L.with_exact(df, {"Month": fiscal.fiscal_label(p), "year": fiscal.period_year(p)})
    df = enrich(df, partner, "partner_name", "partner_pre_aggregated", {"account_type": "Account"})
    return enrich(df, product, "product_sku", "PN", {"Product": "Product"})


def os_audit(joined: DataFrame) -> DataFrame:
    """Partnerless OS-campaign rows above the threshold, checked after the joins."""
    return filters.audit_missing_names(
        joined, "partner_name", "impression", AUDIT_THRESHOLD,
        [PERIOD, "partner_name", "access_country_name", "mfr_name", "product_sku", "impression"],
    )


def os_stage(joined: DataFrame) -> DataFrame:
    """OS-campaign stage rows: partnerless rows dropped after enrichment, apostrophe label."""
    df = filters.require_value(joined, "partner_name")
    df = L.with_exact(df, {"Month": text.guard_text(col("Month"), "apostrophe")})
    return L.project_layout(df, [(PERIOD, "int"), *OS_STAGE_LAYOUT])


def os_bi(history: DataFrame) -> DataFrame:
    """OS-campaign BI rows derived from the whole raw history, without the category."""
    return L.project_layout(history, [(PERIOD, "int"), *OS_BI_LAYOUT])


# ---------------------------------------------------------------- pass-through feeds

def stamp_year(feed: DataFrame, name: str = "year", after: str | None = None) -> DataFrame:
    """Add or overwrite the fiscal year; every other column passes through by name.

    An existing column is overwritten in place; a new one goes right after
    ``after`` when given and present, otherwise first.
    """
    year = fiscal.period_year(col(PERIOD))
    if name in feed.columns:
        return L.with_exact(feed, {name: year})
    cols = [c for c in feed.columns if c not in (PERIOD, "drop_folder", "drop_time")]
    at = cols.index(after) + 1 if after in cols else 0
    out = [col(c) for c in cols]
    out.insert(at, year.alias(name))
    return feed.select(col(PERIOD), *out)


def publisher_stage(feed: DataFrame) -> DataFrame:
    """Publisher rows: fiscal year stamped, everything else as delivered."""
    return _period_first(stamp_year(feed))


def store_review_stage(feed: DataFrame) -> DataFrame:
    """Store-review rows: fiscal year stamped, impressions renamed to review impressions."""
    df = L.rename_columns(stamp_year(feed), {"inline_content_impressions": "review_impressions"})
    return _period_first(df)


def sis_stage(feed: DataFrame) -> DataFrame:
    """Rows exactly as delivered, located by period only."""
    return _period_first(feed)


def ficon_stage(feed: DataFrame) -> DataFrame:
    """Feature-icon rows with the mobile column removed; no year stamp."""
    return _period_first(L.drop_columns(feed, ["mobile"]))


FINDER_LAYOUT: L.Layout = [
    ("month", "int"),
    ("yr", "int"),
    ("subscriberid", "string"),
    ("partner", "string"),
    ("Country", "string"),
    ("Action", "string"),
    ("Steps", "string"),
    ("Steps_selected", "string"),
    ("Conversion_MFR", "string"),
    ("Conversion_PN", "string"),
    ("EventCount", "bigint"),
]


def finder_stage(feed: DataFrame) -> DataFrame:
    """Product-finder events projected to their eleven-column layout."""
    return L.project_layout(feed, [(PERIOD, "int"), *FINDER_LAYOUT])


AR_URL_LAYOUT: L.Layout = [("pn", "string"), ("partner", "string"), ("Url", "string")]


def ar_url_stage(feed: DataFrame) -> DataFrame:
    """Part-number URL rows: three columns, nothing filtered or deduplicated."""
    return L.project_layout(feed, [(PERIOD, "int"), *AR_URL_LAYOUT])


def _period_first(df: DataFrame) -> DataFrame:
    rest = [c for c in df.columns if c not in (PERIOD, "drop_folder", "drop_time")]
    return df.select(col(PERIOD).cast("int").alias(PERIOD), *[col(c) for c in rest])


# ---------------------------------------------------------------- vendor quarterly

VENDOR_MEASURES = (
    "inline_content_impressions", "inline_content_viewport", "inline_content_interactions", "interacted_inline",
    "video_play", "feature_zoom", "feature_hover", "gallery_zoom", "gallery_hover", "hotspot_interactions",
    "interactions_360", "comptable_interactions",
)
VENDOR_LAYOUT: L.Layout = [
    ("Year", "int"),
    ("Month", "int"),
    ("Quarter", "string"),
    ("mfr_name", "string"),
    ("partner", "string"),
    ("pn", "string"),
    ("access_country_name", "string"),
    ("requested_language", "string"),
    ("program", "string"),
    ("Labels", "string"),
    ("Supcean", "string"),
    ("NewPN", "string"),
    ("Category", "string"),
    ("Business Unit", "string"),
    ("ProductId", "string"),
    *[(m, "bigint") for m in VENDOR_MEASURES],
]
# Countries the vendor's quarterly report covers.
VENDOR_COUNTRIES = ("USA", "Canada")


def vendor_quarterly_stage(feed: DataFrame, catalogue: Dim) -> DataFrame:
    """A vendor's quarterly rows: calendar quarter, test partners and other countries dropped, catalogue joined."""
    df = L.with_exact(feed, {"Quarter": fiscal.calendar_quarter(col(PERIOD))})
    df = filters.exclude_prefix(df, "partner", [filters.TEST_WORLD_PREFIX])
    df = filters.keep_values(df, "access_country_name", VENDOR_COUNTRIES)
    df = enrich(df, catalogue, "pn", "MPN", {"Model #": "NewPN", "Category": "Category", "Business unit": "Business Unit"})
    return L.project_layout(df, [(PERIOD, "int"), *VENDOR_LAYOUT])
