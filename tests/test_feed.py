import pytest

from lodgemart.plans import feed
from tests.compare import assert_same
from tests.conftest import data_dir, duck

CASES = [
    ("ingest_order_feed", feed.ingest_order_feed_query, feed.INGEST_ORDER_FEED_SQL),
    ("order_feed_quarantine", feed.order_feed_quarantine_query, feed.ORDER_FEED_QUARANTINE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle(spark, folder, name, query, sql):
    base = data_dir(folder)
    assert_same(query(spark, base), duck(base), sql, f"{name}@{folder}")


def test_payload_edge_cases(spark):
    # Payloads made up for the test: absent versus null keys, wrong types,
    # truncated and non-object JSON.
    rows = [
        (1, "2024-01-01 08:00:00", '{"customer_id": 1, "product_id": 1, "product_quantity": 2}'),
        (2, "2024-01-01 08:00:00", '{"customer_id": 1, "product_id": 1, "product_quantity": 2, '
                                   '"payment_means": null, "delivery_date": "2024-01-01 07:00:00"}'),
        (3, "2024-01-01 08:00:00", '{"customer_id": "1", "product_id": 1.5, "product_quantity": null}'),
        (4, "2024-01-01 08:00:00", '{"customer_id": 1, "produc'),
        (5, "2024-01-01 08:00:00", '[1, 2]'),
        (6, "2024-01-01 08:00:00", None),
        (7, "2024-01-01 08:00:00", '{"customer_id": 9, "product_id": 1, "product_quantity": 1, '
                                   '"order_date": "yesterday"}'),
    ]
    f = spark.createDataFrame(rows, "feed_id long, received_at string, payload string") \
        .selectExpr("feed_id", "CAST(received_at AS TIMESTAMP_NTZ) AS received_at",
                    "'web' AS source", "payload")
    customers = spark.createDataFrame([(1,)], "customer_id long")
    products = spark.createDataFrame([(1,)], "product_id long")
    judged = {r.feed_id: r for r in feed.judge_feed(f, customers, products).collect()}
    assert judged[1].reasons == [] and judged[1].payment_means == "Transfer"
    assert str(judged[1].order_date) == "2024-01-01 08:00:00"
    assert judged[2].reasons == ["check:order_before_delivery"] and judged[2].payment_means is None
    assert judged[3].reasons == ["not_null:product_quantity", "type:customer_id", "type:product_id"]
    for k in (4, 5, 6):
        assert judged[k].reasons == ["malformed"]
    assert judged[7].reasons == ["foreign_key:customer_id", "type:order_date"]


def test_payload_is_exactly_one_object(spark):
    # Payloads made up for the test: white space around one object is fine, anything else after it is not.
    order = '{"customer_id": 1, "product_id": 1, "product_quantity": 2}'
    good = [order, f"\n\t {order} \r\n"]
    bad = [f'{order} {{"x": 1}}', f"{order} junk}}", f"{order}, {order}", f"{order}] [1", f'{order}] {{"a": 1}}',
           f"{order}}} x", f"{order},", "", "{}{}"]
    rows = [(i, payload) for i, payload in enumerate(good + bad)]
    f = spark.createDataFrame(rows, "feed_id long, payload string").selectExpr(
        "feed_id", "TIMESTAMP_NTZ'2024-01-01 08:00:00' AS received_at", "'web' AS source", "payload")
    one = spark.createDataFrame([(1, 1)], "customer_id long, product_id long")
    judged = {r.feed_id: r.reasons for r in feed.judge_feed(f, one, one).collect()}
    assert [judged[i] for i in range(len(rows))] == [[]] * len(good) + [["malformed"]] * len(bad)
