"""The full fan-out: every sink holds what the rules say it should."""

from tests.conftest import data_dir
from tests.frames import duck
from tidemark.plans import streams
from tidemark.plans.oracles import CUSTOMERS_CURRENT_STATE_SQL, ORDERS_CURRENT_STATE_SQL, QUARANTINE_STREAM_SQL


def test_replication_fills_archive_state_and_dead_letters(spark):
    folder = data_dir("odd")
    con = duck(folder)
    got = {(r.table_name, r.sink): r.rows for r in streams.replicate_tables(spark, folder).collect()}
    want = {}
    for table, state_sql in (("orders", ORDERS_CURRENT_STATE_SQL), ("customers", CUSTOMERS_CURRENT_STATE_SQL)):
        topic = f"dbserver1.public.{table}"
        want[(table, "archive")] = con.sql(
            f"SELECT COUNT(*) FROM change_feed WHERE topic = '{topic}' AND value IS NOT NULL"
        ).fetchall()[0][0]
        want[(table, "current_state")] = con.sql(f"SELECT COUNT(*) FROM ({state_sql}) AS s").fetchall()[0][0]
        want[(table, "dead_letters")] = con.sql(
            f"SELECT COUNT(*) FROM ({QUARANTINE_STREAM_SQL}) AS q WHERE topic = '{topic}'"
        ).fetchall()[0][0]
    assert got == want
