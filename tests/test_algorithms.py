"""Jobs without a reference statement, checked against brute force or error bounds."""

from __future__ import annotations

import math
from collections import defaultdict

from feedmart.jobs import commerce, partners
from feedmart.operators.deliveries import current_rows
from feedmart.sources.tables import Tables


def test_components_equal_union_find(spark, sf001):
    edges = partners.subscriber_partner_edges(Tables(spark, sf001)).collect()
    parent: dict[tuple, tuple] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for sub, partner in edges:
        find(("p", partner))
        if sub is not None:
            a, b = find(("s", sub)), find(("p", partner))
            if a != b:
                parent[a] = b
    groups = defaultdict(set)
    subs = defaultdict(set)
    for node in list(parent):
        root = find(node)
        (groups if node[0] == "p" else subs)[root].add(node[1])
    expected = {}
    for root, members in groups.items():
        for p in members:
            expected[p] = (min(members), len(members), len(subs[root]))
    got = {r.partner: (r.component, r.partners, r.subscribers)
           for r in partners.partner_alias_resolution(spark, sf001).collect()}
    assert got == expected


def _exact_rows(spark, root, sql):
    from frames import duck_rows

    return duck_rows(root, sql)[1]


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = dict(_exact_rows(spark, sf001, """
        WITH l AS (SELECT drop_folder, max(drop_time) t FROM commerce_feed GROUP BY 1)
        SELECT CAST(split_part(f.drop_folder,'-',2) AS INT)*100 + CAST(split_part(f.drop_folder,'-',1) AS INT),
               count(DISTINCT SubscriberId)
        FROM commerce_feed f JOIN l ON f.drop_folder = l.drop_folder AND f.drop_time = l.t GROUP BY 1"""))
    got = {r.load_period: r.subscribers for r in commerce.approx_distinct_subscribers(spark, sf001).collect()}
    assert set(got) == set(exact)
    for p, n in exact.items():
        assert abs(got[p] - n) <= 0.05 * n


def _sql(name):
    from feedmart.jobs.reference_sql import sql_files

    return sql_files()[name]


def test_classifier_beats_the_majority_share(spark, sf01):
    accuracy, majority, n = partners.holdout_accuracy(spark, sf01, fraction=0.2, seed=11)
    assert n > 0 and accuracy >= majority


def test_classifier_predicts_every_unlabelled_partner(spark, sf001):
    tables = Tables(spark, sf001)
    labels = {r.partner for r in partners.partner_labels(tables).collect()}
    rows = current_rows(tables.feed("commerce_feed"))
    seen = {r.partner for r in rows.select("partner").distinct().collect() if r.partner is not None}
    out = partners.partner_type_classifier(spark, sf001).collect()
    assert {r.partner for r in out} == seen - labels
    allowed = {r.label for r in partners.partner_labels(tables).collect()}
    assert all(r.predicted_type in allowed for r in out)


def test_long_chain_of_partners_is_one_group(spark):
    # Made-up partners, each sharing a subscriber with the next.
    edges = [(f"s{i}", f"p{i + k:04d}") for i in range(300) for k in (0, 1)] + [(None, "alone")]
    labels, subs = partners.partner_components(spark.createDataFrame(edges, "sub string, partner string"))
    assert {(r.partner, r.label) for r in labels.collect()} == {(f"p{i:04d}", "p0000") for i in range(301)} | {("alone", "alone")}
    assert subs.count() == 300


def test_candidates_ignore_case_and_white_space_of_any_script(spark):
    from feedmart.jobs.quality import _normalised

    names = spark.createDataFrame([("\u00a0\u039f\u0394\u039f\u03a3\u2003", "\u03bf\u03b4\u03bf\u03c3"), (" Acme Inc ", "acme inc")], "a string, b string")
    assert all(r[0] == r[1] for r in names.select(_normalised(names.a), _normalised(names.b)).collect())


def test_each_fault_of_a_schema_is_named(spark):
    from feedmart.jobs.quality import schema_check

    df = spark.createDataFrame([], "a string, b int, d string")
    assert schema_check(df, {"a": "string", "b": "bigint", "c": "string"}) == (["c"], ["b"], ["d"])
