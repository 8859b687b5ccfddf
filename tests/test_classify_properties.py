"""Classification of mutated records: each mutation lands on its expected first failing test."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st_

from tests.records import ORDERS, envelope, records
from tidemark.operators.parse import classify, parse_changes

NUMERIC_FIELDS = ["customer_id", "product_id", "quantity", "created_at", "updated_at"]

MUTATIONS = st_.one_of(
    st_.tuples(st_.just("valid"), st_.sampled_from(["c", "u", "r", "d"])),
    st_.tuples(st_.just("cut"), st_.integers(min_value=1, max_value=200)),
    st_.tuples(st_.just("wrong_type"), st_.sampled_from(NUMERIC_FIELDS)),
    st_.tuples(st_.just("bad_op"), st_.sampled_from(["t", "C", " c", "", "x"])),
    st_.tuples(st_.just("no_image"), st_.sampled_from(["c", "u", "r", "d"])),
    st_.tuples(st_.just("no_key"), st_.sampled_from(["c", "u", "d"])),
)


def mutate(kind, arg, i):
    """A made-up change record with one defect, and the reason it must get."""
    if kind == "valid":
        return envelope(arg, i, 100 + i), None
    if kind == "cut":
        text = envelope("u", i, 100 + i)
        return text[: min(arg, len(text) - 1)], "malformed"
    if kind == "wrong_type":
        doc = json.loads(envelope("u", i, 100 + i))
        doc["payload"]["after"][arg] = "not a number"
        return json.dumps(doc), "malformed"
    if kind == "bad_op":
        doc = json.loads(envelope("u", i, 100 + i))
        doc["payload"]["op"] = arg
        return json.dumps(doc), "unknown_op"
    if kind == "no_image":
        doc = json.loads(envelope(arg, i, 100 + i))
        doc["payload"]["before" if arg == "d" else "after"] = None
        return json.dumps(doc), "missing_image"
    doc = json.loads(envelope(arg, i, 100 + i))
    del doc["payload"]["before" if arg == "d" else "after"]["id"]
    return json.dumps(doc), "null_key"


@settings(max_examples=10, deadline=None)
@given(mutations=st_.lists(MUTATIONS, min_size=1, max_size=25))
def test_each_mutation_gets_its_reason(spark, mutations):
    cases = [mutate(kind, arg, i) for i, (kind, arg) in enumerate(mutations)]
    recs = records(spark, [text for text, _ in cases])
    got = [r[0] for r in classify(parse_changes(recs, ORDERS), ORDERS).orderBy("offset").select("failure_reason").collect()]
    assert got == [reason for _, reason in cases]
