"""The lookup functions in SQL."""

from decimal import Decimal

import pytest

from lodgemart.plans import functions_in_sql
from tests.compare import assert_same
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_the_reports(spark, folder):
    base = data_dir(folder)
    assert_same(functions_in_sql.price_functions_query(spark, base), duck(base), functions_in_sql.PRICE_FUNCTIONS_SQL, folder)


def test_any_query_can_call_them(spark):
    functions_in_sql.price_functions_query(spark, data_dir("sf0.001"))
    price = spark.sql("SELECT unit_price FROM lodgemart_unit_prices WHERE id = 1").first()[0]
    row = spark.sql("SELECT GETUNITPRICE(p) AS a, getunitprice(p + 0) * 2 AS b, GetUnitPrice(NULL) AS c, getDayPrice(-5) AS d "
                    "FROM VALUES (1) AS t(p) WHERE GetUnitPrice(p) > 0").first()
    assert row.a == price and row.b == 2 * price and row.c is None and row.d is None and isinstance(row.a, Decimal)
