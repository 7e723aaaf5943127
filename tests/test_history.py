"""Histories built from a series of small exports made up for the tests."""

import random

import pytest

from forumlens.plans import history

SCHEMA = "Id long, Title string, Score long"


def test_every_earlier_state_can_be_restored(spark, tmp_path):
    rng, folder = random.Random(4), str(tmp_path / "history")
    exports = [{i: (rng.choice([None, "", "a", "A", "a "]), rng.choice([None, 0, 1]))
                for i in range(40) if rng.random() < 0.8} for _ in range(4)]
    exports.insert(2, dict(exports[1]))   # nothing changed
    exports.append({})                    # everything is gone
    for number, rows in enumerate(exports, 3):
        export = spark.createDataFrame([(i, *values) for i, values in rows.items()], SCHEMA)
        history.apply_export(export, folder, number)
        history.apply_export(export, folder, number)   # a second time does nothing
    for number, rows in enumerate(exports, 3):
        found = history.rows_at(spark, folder, number).collect()
        assert sorted(found, key=str) == sorted([(i, *values) for i, values in rows.items()], key=str)
    versions = history.read_history(spark, folder).collect()
    changes = sum(exports[n].get(i, "gone") != before.get(i, "gone") and i in exports[n]
                  for n, before in enumerate([{}, *exports[:-1]]) for i in range(40))
    assert len(versions) == changes


def test_an_export_that_failed_leaves_the_history_as_it_was(spark, tmp_path):
    folder = str(tmp_path / "history")
    history.apply_export(spark.createDataFrame([(1, "a", 1)], SCHEMA), folder, 1)
    broken = spark.createDataFrame([(1, "b", 1)], SCHEMA).selectExpr(
        "Id", "Title", "cast(raise_error('broken off') as long) as Score")
    with pytest.raises(Exception, match="broken off"):
        history.apply_export(broken, folder, 2)
    assert [tuple(r) for r in history.read_history(spark, folder).collect()] == [(1, "a", 1, 1, None)]
    history.apply_export(spark.createDataFrame([(1, "b", 1)], SCHEMA), folder, 2)
    assert sorted(map(tuple, history.read_history(spark, folder).collect()))[0][:4] == (1, "a", 1, 1)
