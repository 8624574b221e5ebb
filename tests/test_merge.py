"""Customer upserts equal the batch silver table, whatever the delivery split."""

import uuid

from pyspark.sql import functions as F

from lakeloom.entities import CUSTOMERS
from lakeloom.plans import silver
from lakeloom.plans.merge import merge_dimension
from lakeloom.sources.tables import Lakehouse, read_feed


def test_merge_in_any_order_equals_silver(spark, small, scratch):
    feed = read_feed(spark, small, "customer_raw")
    expected = sorted(map(tuple, silver.silver_dimension(feed, CUSTOMERS).collect()), key=str)
    part = F.pmod(F.xxhash64(*feed.columns), F.lit(3))
    for order in ((0, 1, 2), (2, 1, 0, 2)):
        house = Lakehouse(spark, f"{scratch}/{len(order)}", prefix=f"m_{uuid.uuid4().hex[:8]}")
        for k in order:
            merge_dimension(house, feed.filter(part == k))
        got = sorted(map(tuple, house.read("silver", "customers").collect()), key=str)
        assert got == expected
