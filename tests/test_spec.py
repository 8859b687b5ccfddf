"""The table registry read from the capture-tables configuration."""

from tests.conftest import data_dir
from tidemark.spec import ENVELOPE, FLAT, Registry


def registry(spark, scale="odd"):
    return Registry.from_table(spark.read.parquet(f"{data_dir(scale)}/capture_tables.parquet"))


def test_versions_and_latest(spark):
    reg = registry(spark)
    assert reg.spec("orders").version == 1
    assert reg.latest("orders").version == 2
    assert reg.latest("orders").row_fields[-1] == "coupon_code"
    assert reg.spec("orders", 2).row_fields == reg.latest("orders").row_fields


def test_topics_come_from_the_registry(spark):
    reg = registry(spark)
    assert set(reg.topics()) == {"dbserver1.public.orders", "dbserver1.public.customers"}
    assert "dbserver1.public.products" in reg.topics(subscribed_only=False)
    assert reg.spec("products").wire_format == FLAT and reg.spec("orders").wire_format == ENVELOPE
    assert reg.topics(latest=True)["dbserver1.public.orders"].version == 2


def test_keys_only_keeps_the_key_and_format(spark):
    spec = registry(spark).spec("orders").keys_only()
    assert spec.row_fields == ["id"] and spec.keys == ("id",) and spec.wire_format == ENVELOPE


def test_repeated_config_rows_give_one_spec_each(spark):
    table = spark.read.parquet(f"{data_dir('odd')}/capture_tables.parquet")
    reg = Registry.from_table(table.unionByName(table))
    assert sorted((s.name, s.version) for s in reg.tables()) == [("customers", 1), ("orders", 1), ("products", 1)]
