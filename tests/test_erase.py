"""Erasing deleted rows from an archive."""

import json

from pyspark.sql import functions as F

from tests.records import BASE, ORDERS, envelope, records, row
from tidemark.operators.erase import erase_rows
from tidemark.operators.parse import archive_rows, parse_changes


def test_records_are_erased_by_key_and_by_either_image(spark):
    # Records made up for the test; all have the message key {"id":1}, but for the last ones.
    moved = json.loads(envelope("u", 3, 5))
    moved["payload"]["before"] = row(2)
    values = [envelope("c", 1, 4), "damaged {", json.dumps(moved), envelope("c", 4, 6)]
    recs = records(spark, values).selectExpr("topic", "partition", "offset", "timestamp", "IF(offset > 101, CAST('no key' AS BINARY), key) AS key", "value")
    archive = archive_rows(parse_changes(recs, ORDERS), processed_at=F.lit(BASE))
    once = erase_rows(archive, spark.createDataFrame([(1,), (2,)], "id long"), ORDERS)
    found = [(r.erased, r.raw_value is None) for r in once.orderBy("offset").collect()]
    assert found == [(True, True), (True, True), (True, True), (False, False)]
    again = erase_rows(once, spark.createDataFrame([], "id long"), ORDERS)
    assert again.orderBy("offset").collect() == once.select(*again.columns).orderBy("offset").collect()
