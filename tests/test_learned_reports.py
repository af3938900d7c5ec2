"""Word scores, clusters and demand forecasts on rows made up for the test."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from emporium.plans.clusters import cluster_people
from emporium.plans.comments import review_comment_words
from emporium.plans.demand import START, forecast
from tests.tables import review, write_tables


def test_words_without_accents_and_case(spark):
    reviews = [review("r1", "o1", 1, "NÃO, não... não!"), review("r1", "o2", 4, "nao gostei 100%\nмир"), review("r2", "o3", 5, None), review("r3", "o3", 5, " !")]
    found = {r.word: (r.n_reviews, r.n_low, r.avg_score) for r in review_comment_words(spark, write_tables(spark, {"mkt_order_reviews": reviews})).collect()}
    assert found == {"nao": (2, 1, 2.5), "gostei": (1, 0, 4.0), "100": (1, 0, 4.0), "мир": (1, 0, 4.0)}


def test_clear_groups_of_people_are_found(spark):
    rng, rows = random.Random(4), []
    for group, (recency, frequency, monetary) in enumerate([(3, 1, 20), (300, 1, 20), (3, 1, 3000), (300, 1, 3000), (30, 40, 400)]):
        rows += [(f"{group}-{k}", recency + rng.randint(0, 2), frequency, float(monetary + k // 2)) for k in range(40)]
    found = defaultdict(set)
    for r in cluster_people(spark.createDataFrame(rows, "customer_unique_id string, recency int, frequency long, monetary double")).collect():
        found[r.customer_unique_id[0]].add(r.cluster)
    assert sorted(c for own in found.values() for c in own) == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("rows,clusters", [([], set()), ([("a", 1, 1, 1.0), ("b", 1, 1, 1.0)], {1})])
def test_clusters_of_few_people(spark, rows, clusters):
    people = spark.createDataFrame(rows, "customer_unique_id string, recency int, frequency long, monetary double")
    assert {r.cluster for r in cluster_people(people).collect()} == clusters


def test_forecast_counts_weeks_without_sales(spark):
    weeks = [("steady", age, 10) for age in range(40)] + [("stopped", age, 10) for age in range(30, 40)] + [("new", 0, 4)]
    found = defaultdict(list)
    for r in forecast(spark.createDataFrame(weeks, "category string, age int, n long"), START).collect():
        found[r.category].append((r.week_start, r.forecast_lines))
    assert all(sorted(d for d, _ in f) == [START + dt.timedelta(weeks=k) for k in range(6)] for f in found.values())
    assert [n for _, n in found["steady"]] == pytest.approx([10] * 6) and [n for _, n in found["new"]] == pytest.approx([4] * 6)
    assert all(0 <= n < 2.5 for _, n in found["stopped"])
