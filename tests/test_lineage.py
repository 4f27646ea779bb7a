"""Parent chains against walking them one step at a time."""

import random

import pytest

from fhirloom.operators import lineage
from fhirloom.plans.lineage import trace_parent_chains_job
from fhirloom.sources.tables import read_source


def walked(rows):
    parents = {}
    for key, parent in rows:
        if key is not None:
            known = [p for p in (parents.get(key), parent) if p is not None]
            parents[key] = min(known, default=None)
    found = []
    for key in parents:
        at, seen = key, {}
        while parents[at] in parents and at not in seen:
            seen[at] = len(seen)
            at = parents[at]
        if at in seen:
            loop = [x for x, n in seen.items() if n >= seen[at]]
            found.append((key, "loop" if key in loop else "into_loop", None, min(loop)))
        else:
            found.append((key, "complete" if parents[at] is None else "unknown_parent", len(seen), at))
    return sorted(found)


def traced(spark, rows):
    return sorted(map(tuple, lineage.trace_parents(spark.createDataFrame(rows, "k string, p string"), "k", "p").collect()))


def test_planted_chains_and_loops(spark, monkeypatch):
    # Made-up lineage: a long chain, one that breaks off, loops of 1, 2 and 37, and a chain into the last.
    rows = [(f"a{i:03}", f"a{i - 1:03}" if i else None) for i in range(150)]
    rows += [("b1", "b0"), ("b2", "b1"), ("self", "self"), ("x", "y"), ("y", "x"), (None, "x"), ("twice", "x"), ("twice", "a001"), ("twice", None)]
    rows += [(f"c{i:02}", f"c{(i + 1) % 37:02}") for i in range(37)] + [(f"d{i:02}", f"d{i - 1:02}" if i else "c20") for i in range(60)]
    rounds, doubled = [], lineage._doubled
    monkeypatch.setattr(lineage, "_doubled", lambda steps: rounds.append(1) or doubled(steps))
    assert traced(spark, rows) == walked(rows)
    assert len(rounds) <= 10


def test_random_parents(spark):
    pick = random.Random(3)
    rows = [(str(i), str(pick.randrange(110)) if pick.random() < 0.97 else None) for i in range(100)]
    assert traced(spark, rows) == walked(rows)
    assert traced(spark, []) == []


@pytest.mark.parametrize("source", ["odd", "mid"])
def test_supplied_tables(spark, odd_dir, sf_mid, source):
    folder = odd_dir if source == "odd" else sf_mid
    found = trace_parent_chains_job(spark, folder).collect()
    for table, key, parent in (("biosample", "sample_id", "parent_sample_id"), ("study", "study_id", "parent_study")):
        rows = [tuple(r) for r in read_source(spark, folder, table).select(key, parent).collect()]
        assert sorted(tuple(r)[2:] for r in found if r.table_name == table) == walked(rows)
    assert {r.column for r in found} == {"parent_sample_id", "parent_study"}
