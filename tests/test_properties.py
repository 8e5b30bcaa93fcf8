"""Property tests against brute-force Python versions: note fields, account levels, and
key ranges that cover every key exactly once."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyhouse.functions.codes import account_levels
from tallyhouse.functions.text import note_cnpj, note_contract
from tallyhouse.sources.jdbc import _merge_buckets, _range_predicates, key_range_predicates

FRAGMENTS = ["Contrato:", "CNPJ:", ",", " ", "12", "x", "ção", "/", "-", "contrato:", ""]
notes = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join) | st.none()


def _contract(note):
    if note is None:
        return None
    start = note.find("Contrato:") + 1 + 9
    length = note.find(",") + 1 - 10
    if length < 0:
        return None
    return note[start - 1:start - 1 + length]


def _cnpj(note):
    if note is None:
        return None
    return note[note.find("CNPJ:") + 1 + 5 - 1:]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(notes, min_size=1, max_size=40))
def test_note_fields_match_brute_force(spark, batch):
    df = spark.createDataFrame([(n,) for n in batch], "note string")
    got = [(r[0], r[1]) for r in df.select(note_contract("note"), note_cnpj("note")).collect()]
    assert got == [(_contract(n), _cnpj(n)) for n in batch]


codes = st.lists(st.sampled_from(["", "2", "01", "3", "10"]), min_size=1, max_size=7).map(".".join)


def _levels(code):
    parts = code.split(".")
    return tuple(int(parts[i]) if i < len(parts) and parts[i] != "" else None for i in range(6))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(codes, min_size=1, max_size=40))
def test_account_levels_match_brute_force(spark, batch):
    df = spark.createDataFrame([(c,) for c in batch], "conta string")
    got = [tuple(r) for r in df.select(*account_levels("conta")).collect()]
    assert got == [_levels(c) for c in batch]


def _matches(pred: str, column: str, value: int) -> bool:
    """Evaluate one generated range predicate for an integer value."""
    ok = True
    for clause in pred.split(" AND "):
        name, op, *rest = clause.split(" ")
        if name != column:
            continue
        if op == "IS":
            ok = ok and rest == ["NOT", "NULL"]
            continue
        bound = int(rest[0])
        ok = ok and (value < bound if op == "<" else value >= bound)
    return ok


@given(st.integers(-50, 50), st.integers(0, 200), st.integers(1, 20),
       st.lists(st.integers(-100, 300), max_size=30))
def test_equal_width_ranges_cover_each_key_once(lo, span, k, values):
    preds = key_range_predicates("c", lo, lo + span, k)
    body = [p for p in preds if "IS NULL" not in p]
    for v in values:
        assert sum(_matches(p, "c", v) for p in body) == 1


@given(st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 50)), min_size=1, max_size=40,
                unique_by=lambda b: b[0]), st.integers(1, 200), st.lists(st.integers(-10, 1010)))
def test_balanced_ranges_cover_each_key_once(buckets, target, values):
    buckets = sorted(buckets)
    preds = _range_predicates("c", _merge_buckets(buckets, target))
    for v in values:
        assert sum(_matches(p, "c", v) for p in preds) == 1
