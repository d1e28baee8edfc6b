"""A store that extends given tables reads them in place and never writes to them."""

import os

from tallyhouse import jobs
from tallyhouse.plans.store import WarehouseStore

from tests.helpers import data_dir


def _bytes_below(folder):
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files)


def test_given_tables_are_extended_until_emptied(spark, workdir):
    d = data_dir("sf0.001")
    given = jobs.read_table(spark, d, "fact_sales_line")
    store = WarehouseStore(spark, workdir + "/own", extends=d).create()
    count = given.count()
    assert store.row_count("fact_sales_line") == count
    assert store.appended("fact_sales_line").count() == 0
    assert _bytes_below(workdir) < 50_000

    store.append("fact_sales_line", given.limit(3))
    again = WarehouseStore(spark, store.root, extends=d).create()
    assert again.row_count("fact_sales_line") == count + 3
    assert again.read("fact_sales_line").where("sale_month is null and sale_date is not null").count() == 0

    store.truncate("fact_sales_line")
    assert store.row_count("fact_sales_line") == 0
    store.append("fact_sales_line", given.limit(2))
    assert store.row_count("fact_sales_line") == 2
    assert store.row_count("dim_seller") == jobs.read_table(spark, d, "dim_seller").count()
    assert given.count() == count


def test_replaced_table_leaves_the_given_rows(spark, workdir):
    d = data_dir("sf0.001")
    store = WarehouseStore(spark, workdir + "/own", extends=d).create()
    store.replace("dim_seller", store.read("dim_seller").limit(1))
    assert store.row_count("dim_seller") == 1
