"""The command line finds jobs by name and runs them."""

import pytest

from lakeloom.__main__ import find_job, main
from lakeloom.plans import retail


def test_find_job_by_name():
    assert find_job("category_revenue") is retail.category_revenue
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_job_writes_parquet(spark, small, scratch):
    assert main(["job", "store_amount_range", "--feeds", small, "--out", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0
