"""Recommendations: the index against all pairs, and products kept back from training."""

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeloom.operators import ml
from lakeloom.operators.recommendation_index import best_for_users, best_items, build_cells, recall
from lakeloom.plans import learning

FACTORS = "id long, features array<float>"


def _vectors(spark, matrix):
    return spark.createDataFrame([(i, [float(x) for x in row]) for i, row in enumerate(matrix)], FACTORS).repartition(3)


def test_best_items_equal_sorting_all_pairs(spark):
    rng = np.random.default_rng(1)
    items, queries = rng.integers(0, 4, (300, 3)).astype(float), rng.integers(0, 4, (20, 3)).astype(float)
    got = {(r["query"], r.id) for r in best_items(_vectors(spark, items), queries, 7).collect()}
    scores = queries @ items.T  # small whole numbers, so many scores are equal
    assert got == {(q, i) for q in range(20) for i in sorted(range(300), key=lambda i: (-scores[q, i], i))[:7]}


def test_index_finds_nearly_all(spark):
    rng = np.random.default_rng(2)
    users, items = _vectors(spark, rng.gamma(0.3, 1, (3000, 8))), _vectors(spark, rng.gamma(0.3, 1, (2000, 8)))
    cells = build_cells(users, items)
    assert max(map(len, cells.ids)) == 100
    assert recall(users, items, cells, 10) >= 0.9
    assert best_for_users(users, cells, 10).groupBy("id").count().where("count = 10").count() == 3000


def test_users_without_preference_and_known_items(spark):
    users = spark.createDataFrame([(1, [0.0, 0.0], None), (2, [1.0, 0.0], [7, None]), (3, [0.0, 2.0], [5, 6, 7])],
                                  FACTORS + ", known array<long>")
    items = spark.createDataFrame([(7, [3.0, 1.0]), (5, [2.0, 1.0]), (6, [2.0, 1.0])], FACTORS)
    got = best_for_users(users, build_cells(users, items), 2).collect()
    assert sorted((r.id, r.rank, r.item, r.score) for r in got) == [
        (1, 1, 5, 0.0), (1, 2, 6, 0.0), (2, 1, 5, 2.0), (2, 2, 6, 2.0)]
    nobody = users.where("id = 1")
    assert best_for_users(nobody, build_cells(nobody, items), 1).first().item == 5


def test_same_results_as_all_pairs_on_purchases(spark, data_root):
    bought = (spark.read.parquet(f"{data_root}/sf0.01/club_sales.parquet")
              .groupBy("customer_id", "product_id").agg(F.count("*").alias("n")))
    model = ml.factorise(bought, "customer_id", "product_id", "n")
    best, found = ml.recommend(model, "customer_id", "product_id", shortlist=40)
    exact = ml.recommend_exactly(model, "customer_id", "product_id")
    shared = best.join(exact, ["customer_id", "product_id"]).count()
    assert shared >= 0.9 * exact.count() and found >= 0.9


def test_kept_back_purchases_are_recommended(spark, data_root):
    """A tenth of what each customer bought is hidden; the ten offers must find more of it than the best sellers do."""
    bought = spark.read.parquet(f"{data_root}/sf0.01/club_sales.parquet").select("customer_id", "product_id")
    back = F.pmod(F.xxhash64("customer_id", "product_id"), F.lit(10)) == 0
    train, hidden = bought.where(~back), bought.where(back).distinct()
    best, _ = learning.new_club_products(train)
    assert best.join(train, ["customer_id", "product_id"]).isEmpty()
    assert best.groupBy("customer_id").count().where("count != 10").isEmpty()

    sellers = (train.select("customer_id").distinct().crossJoin(train.groupBy("product_id").count())
               .join(train.distinct(), ["customer_id", "product_id"], "left_anti")
               .withColumn("rank", F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("count")))))

    def hits(offers):
        return hidden.join(offers.where("rank <= 10"), ["customer_id", "product_id"]).count() / hidden.count()

    assert hits(best) > 1.5 * hits(sellers)


def test_ids_beyond_32_bits(spark):
    """Customers 0 to 39 buy products of their own parity; their ids are made long."""
    customer, product = 10**12, -7 * 10**10
    bought = spark.createDataFrame([(customer + c, product - p, 1) for c in range(40) for p in range(30) if p % 2 == c % 2 and (p + c) % 5],
                                   "customer_id long, product_id long, n long")
    factors = ml.factorise(bought, "customer_id", "product_id", "n", rank=2)
    best, found = ml.recommend(factors, "customer_id", "product_id", k=5, known=bought.select("customer_id", "product_id").limit(0))
    rows = best.collect()
    assert found == 1 and len(rows) == 200
    exact = ml.recommend_exactly(factors, "customer_id", "product_id", k=5).collect()
    for r in [*rows, *exact]:
        assert 0 <= r.customer_id - customer < 40 and 0 <= product - r.product_id < 30
        assert (product - r.product_id) % 2 == (r.customer_id - customer) % 2


def test_purchases_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    purchases = spark.range(300).selectExpr("id % 30 customer", "id % 7 product", "1L purchases")
    factors = ml.factorise(purchases.mapInPandas(count, purchases.schema), "customer", "product", "purchases")
    assert factors.users.count() == 30
    assert seen.value == 300
