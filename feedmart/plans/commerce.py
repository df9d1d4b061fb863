"""Commerce feed: the monthly commerce-logo report.

Per row of the current deliveries: apply subscriber overrides, list
high-traffic rows with no partner, drop partnerless, internal and flagged
rows, stamp the period label, build the price key, enrich from the partner,
locale, geo and price lookups, price the cart, default the partner type and
shape the 31-column report. The BI table is a 23-column projection of it.

The whole plan is scan -> filter -> four broadcast joins -> project: no
shuffle, one pipelined stage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions import filters, fiscal, repair, text
from feedmart.operators import layout as L
from feedmart.operators.layout import col
from feedmart.operators.lookups import Lookup, enrich

PERIOD = "load_period"

# Report columns of the commerce stage and raw history, in order, with types.
STAGE_LAYOUT: L.Layout = [
    ("Program", "string"),
    ("Fiscal Year", "int"),
    ("Fiscal Quarter", "string"),
    ("Month", "string"),
    ("Partner Type", "string"),
    ("User Country", "string"),
    ("Region", "string"),
    ("Cross Sell SKU Mfr", "string"),
    ("1 - Product Type", "string"),
    ("2 - Product Version", "string"),
    ("3 - License/Product Type", "string"),
    ("4 - License Count/Yrs", "string"),
    ("Logos Served", "bigint"),
    ("Hover Impressions", "bigint"),
    ("Hover Rate", "double"),
    ("View Details", "bigint"),
    ("Add to Cart", "bigint"),
    ("Add to Cart Qty w/ Multiplier", "bigint"),
    ("Add to Cart Qty", "bigint"),
    ("Action Context", "string"),
    ("Subscriber ID", "string"),
    ("LCID", "bigint"),
    ("Partner Name (Aggregated)", "string"),
    ("Account Type", "string"),
    ("Unit Price", "string"),
    ("Total Revenue", "decimal(18,2)"),
    ("Concat", "string"),
    ("Partner (Pre-aggregated)", "string"),
    ("Delete?", "string"),
    ("DeleteTester", "string"),
    ("Stopped/NotLive", "string"),
]

# Dashboard columns of the commerce BI history, in order, with types.
# The misspelt "Calander Year" header is what the dashboards bind to.
BI_LAYOUT: L.Layout = [
    ("Program", "string"),
    ("Fiscal Year", "int"),
    ("Calander Year", "int"),
    ("Month_num", "string"),
    ("Month_text", "string"),
    ("Partner Type", "string"),
    ("User Country", "string"),
    ("Region", "string"),
    ("Cross Sell SKU Mfr", "string"),
    ("1 - Product Type", "string"),
    ("2 - Product Version", "string"),
    ("3 - License/Product Type", "string"),
    ("4 - License Count/Yrs", "string"),
    ("Logos Served", "bigint"),
    ("Hover Impressions", "bigint"),
    ("Hover Rate", "double"),
    ("View Details", "bigint"),
    ("Add to Cart", "bigint"),
    ("Add to Cart Qty w/ Multiplier", "bigint"),
    ("Add to Cart Qty", "bigint"),
    ("Partner Name (Aggregated)", "string"),
    ("Unit Price", "string"),
    ("Total Revenue", "decimal(18,2)"),
]

# Feed names to report names, applied all at once.
RENAMES = {
    "FiscalYear": "Fiscal Year",
    "FiscalQuarter": "Fiscal Quarter",
    "CountryName": "User Country",
    "CrossSell_Manufacturer": "Cross Sell SKU Mfr",
    "Level_1": "1 - Product Type",
    "Level_2": "2 - Product Version",
    "Level_3": "3 - License/Product Type",
    "Level_4": "4 - License Count/Yrs",
    "Logos_served": "Logos Served",
    "Hover_impression": "Hover Impressions",
    "Hover_rate": "Hover Rate",
    "View_details": "View Details",
    "Add_to_cart": "Add to Cart",
    "Add_to_cart_qty": "Add to Cart Qty w/ Multiplier",
    "Add_to_cart_qty_base": "Add to Cart Qty",
    "ActionContext": "Action Context",
    "SubscriberId": "Subscriber ID",
    "Lcid": "LCID",
    "partner": "Partner (Pre-aggregated)",
}

AUDIT_THRESHOLD = 1000


def audit(feed: DataFrame, overrides: Mapping[str, Mapping[str, str]] | None = None) -> DataFrame:
    """High-traffic rows with no partner, after overrides and before any filter."""
    df = repair.override_by_key(feed, "SubscriberId", overrides)
    return filters.audit_missing_names(
        df, "partner", "Logos_served", AUDIT_THRESHOLD, [PERIOD, "partner", "SubscriberId", "Logos_served"]
    )


def stage(
    feed: DataFrame,
    partner: Lookup | DataFrame,
    locale: Lookup | DataFrame,
    geo: Lookup | DataFrame,
    price: Lookup | DataFrame,
    overrides: Mapping[str, Mapping[str, str]] | None = None,
    *,
    lenient_prices: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The commerce stage rows (``load_period`` plus the report layout); ``keep`` names feed columns to add."""
    df = repair.override_by_key(feed, "SubscriberId", overrides)
    df = filters.require_value(df, "partner")
    df = filters.exclude_prefix(df, "partner", filters.INTERNAL_PREFIXES)
    df = filters.exclude_containing(df, "Program", filters.CHECK_MARKER)
    df = L.drop_columns(df, ["Region"])
    df = L.stamp_period(df, {
        "Month": fiscal.fiscal_label(col(PERIOD)),
        "Concat": text.filled_key([col("Level_1"), col("Level_2")], ["nan", ""]),
    })
    df = enrich(df, partner, "partner", "partner_pre_aggregated", {
        "partner_name_aggregated": "Partner Name (Aggregated)",
        "partner_type": "Partner Type",
        "account_type": "Account Type",
    })
    df = enrich(df, locale, "Lcid", "Lcid", {})
    df = enrich(df, geo, "CountryName", "country_name", {"region_name": "Region"})
    df = enrich(df, price, "Concat", "concat", {"price": "__price"})
    unit_price = repair.value_if_positive(col("__price"), col("Add_to_cart_qty"))
    df = L.with_exact(df, {
        "Unit Price": unit_price,
        "Total Revenue": text.priced_revenue(col("Add_to_cart_qty"), unit_price, lenient=lenient_prices),
        "Partner Type": repair.default_unmapped(col("Partner Type")),
        "Delete?": F.lit(""),
        "DeleteTester": F.lit(""),
        "Stopped/NotLive": F.lit(""),
    })
    df = L.rename_columns(df, RENAMES)
    df = L.with_exact(df, {"Month": text.guard_text(col("Month"), "formula")})
    return L.project_layout(df, [(PERIOD, "int"), *STAGE_LAYOUT, *((c, df.schema[c].dataType.simpleString()) for c in keep)])


def bi(stage_rows: DataFrame) -> DataFrame:
    """The commerce BI rows: the dashboard projection of stage rows."""
    p = col(PERIOD)
    df = L.with_exact(stage_rows, {
        "Calander Year": fiscal.calendar_year(fiscal.period_year(p), fiscal.period_month(p)),
        "Month_num": fiscal.label_number(p),
        "Month_text": fiscal.month_abbr(p),
    })
    return L.project_layout(df, [(PERIOD, "int"), *BI_LAYOUT])
