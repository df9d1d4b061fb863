"""Partner curation: alias groups from shared subscribers, and partner-type prediction."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions import filters
from feedmart.operators.deliveries import current_rows
from feedmart.operators.components import connected_components
from feedmart.session import run_dir, saved
from feedmart.sources.tables import Tables


def subscriber_partner_edges(tables: Tables) -> DataFrame:
    """Distinct (subscriber, partner) pairs seen in one row of the commerce or campaign feed."""
    commerce = current_rows(tables.feed("commerce_feed")).select(
        F.col("SubscriberId").alias("sub"), F.col("partner").alias("partner")
    )
    events = current_rows(tables.feed("campaign_event_feed")).select(
        F.col("SubscriberId").alias("sub"), F.col("partner_name").alias("partner")
    )
    rows = commerce.unionByName(events).filter(F.col("partner").isNotNull())
    rows = rows.filter(~filters.starts_with_any(F.col("partner"), filters.INTERNAL_PREFIXES))
    return rows.distinct()


def partner_components(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Label every partner and subscriber with the smallest partner text in its component.

    Partners are linked to the smallest partner of each of their subscribers,
    which is one link for each pair seen and keeps who belongs together.
    """
    folder = run_dir(edges.sparkSession, "partner-aliases")
    edges = saved(edges, folder, "edges")
    linked = edges.filter(F.col("sub").isNotNull())
    first = linked.groupBy("sub").agg(F.min("partner").alias("first"))
    links = linked.join(first, "sub").select(F.col("partner").alias("a"), F.col("first").alias("b"))
    links = links.union(edges.select("partner", "partner"))
    groups = connected_components(links, f"{folder}/groups")
    labels = saved(groups.select(F.col("node").alias("partner"), F.col("component").alias("label")), folder, "labels")
    subs = first.join(labels, first["first"] == labels["partner"]).select("sub", "label")
    return labels, subs


def partner_alias_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Partner spellings grouped by shared subscribers, transitively."""
    edges = subscriber_partner_edges(Tables(spark, root))
    labels, subs = partner_components(edges)
    partner_counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("partners"))
    sub_counts = subs.groupBy("label").agg(F.count(F.lit(1)).alias("subscribers"))
    out = labels.join(partner_counts, "label").join(sub_counts, "label", "left")
    return out.select(
        "partner",
        F.col("label").alias("component"),
        F.col("partners").cast("bigint"),
        F.coalesce(F.col("subscribers"), F.lit(0)).cast("bigint").alias("subscribers"),
    )


# ---------------------------------------------------------------- partner type

FEATURES = ("log_rows", "log_logos_per_row", "hover_rate", "view_rate", "cart_rate", "multiplier", "log_subscribers")
UNKNOWN_TYPE = "Unknown"


def partner_profiles(tables: Tables) -> DataFrame:
    """One traffic profile per commerce partner text, from its current rows."""
    rows = current_rows(tables.feed("commerce_feed")).filter(F.col("partner").isNotNull())
    g = rows.groupBy("partner").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("Logos_served").alias("logos"),
        F.avg("Hover_rate").alias("hover_rate"),
        F.sum("View_details").alias("views"),
        F.sum("Add_to_cart").alias("carts"),
        F.sum("Add_to_cart_qty").alias("qty"),
        F.sum("Add_to_cart_qty_base").alias("qty_base"),
        F.approx_count_distinct("SubscriberId").alias("subs"),
    )
    logos = F.coalesce(F.col("logos"), F.lit(0)).cast("double")
    return g.select(
        "partner",
        F.log1p(F.col("n").cast("double")).alias("log_rows"),
        F.log1p(logos / F.col("n")).alias("log_logos_per_row"),
        F.coalesce(F.col("hover_rate"), F.lit(0.0)).alias("hover_rate"),
        F.coalesce(F.col("views") / F.when(logos > 0, logos), F.lit(0.0)).alias("view_rate"),
        F.coalesce(F.col("carts") / F.when(logos > 0, logos), F.lit(0.0)).alias("cart_rate"),
        F.coalesce(F.col("qty") / F.when(F.col("qty_base") > 0, F.col("qty_base")), F.lit(0.0)).alias("multiplier"),
        F.log1p(F.col("subs").cast("double")).alias("log_subscribers"),
    )


def partner_labels(tables: Tables) -> DataFrame:
    """Partner types of lookup keys listed once with a known type."""
    dim = tables.lookup("partner_map").df.filter(F.col("partner_pre_aggregated").isNotNull())
    g = dim.groupBy("partner_pre_aggregated").agg(F.count(F.lit(1)).alias("__n"), F.min("partner_type").alias("label"))
    g = g.filter((F.col("__n") == 1) & F.col("label").isNotNull() & (F.col("label") != UNKNOWN_TYPE))
    return g.select(F.col("partner_pre_aggregated").alias("partner"), "label")


def _pipeline(seed: int) -> Pipeline:
    indexer = StringIndexer(inputCol="label", outputCol="label_index", handleInvalid="error")
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label_index", numTrees=200, maxDepth=6, seed=seed,
    )
    return Pipeline(stages=[indexer, assemble, forest])


def fit_partner_types(train: DataFrame, seed: int = 7):
    model = _pipeline(seed).fit(train)
    labels = model.stages[0].labels
    back = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels)
    return model, back


def predict_partner_types(model, back, profiles: DataFrame) -> DataFrame:
    return back.transform(model.transform(profiles)).select("partner", "predicted_type")


def partner_type_classifier(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """Predicted partner type for every commerce partner the lookup leaves without a usable type."""
    tables = Tables(spark, root)
    profiles = saved(partner_profiles(tables), run_dir(spark, "partner-types"), "profiles")
    labels = partner_labels(tables)
    train = profiles.join(labels, "partner")
    model, back = fit_partner_types(train, seed)
    unlabelled = profiles.join(labels, "partner", "left_anti")
    return predict_partner_types(model, back, unlabelled)


def holdout_accuracy(spark: SparkSession, root: str, fraction: float = 0.2, seed: int = 11) -> tuple[float, float, int]:
    """(accuracy, majority share, size) on a seeded held-out share of labelled partners."""
    tables = Tables(spark, root)
    labelled = partner_profiles(tables).join(partner_labels(tables), "partner")
    # A seeded hash of the partner text picks the held-out share the same way on every evaluation.
    bucket = F.pmod(F.xxhash64(F.col("partner"), F.lit(seed)), F.lit(10_000)) / 10_000.0
    held = labelled.withColumn("__held", bucket < fraction)
    test = held.filter(F.col("__held")).drop("__held")
    train = held.filter(~F.col("__held")).drop("__held")
    model, back = fit_partner_types(train)
    scored = predict_partner_types(model, back, test.drop("label")).join(test.select("partner", "label"), "partner")
    hits = scored.agg(
        F.sum((F.col("predicted_type") == F.col("label")).cast("long")).alias("hits"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    n = int(hits["n"])
    if not n:
        return 0.0, 0.0, 0
    top = test.groupBy("label").count().agg(F.max("count")).first()[0]
    return int(hits["hits"]) / n, int(top) / n, n
