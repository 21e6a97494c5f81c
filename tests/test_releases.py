"""Releases: all tables change together, a stopped publication changes nothing, and going back restores the rows."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from starmart.sources.releases import Releases
from starmart.sources.warehouse import Warehouse


@pytest.fixture
def releases(spark, work_dir):
    return Releases(Warehouse(spark, work_dir, f"releases_{uuid.uuid4().hex[:8]}"))


def numbers(spark, n):
    """Two tables that belong together: both hold ``n`` in every row."""
    return {"small": spark.range(n).select(F.lit(n).alias("n")), "large": spark.range(10 * n).select("id", F.lit(n).alias("n"))}


def seen(releases):
    """What a reader finds in both tables."""
    return [sorted({r.n for r in releases.wh.table(t).collect()}) + [releases.wh.table(t).count()] for t in ("small", "large")]


def test_going_back_and_removing(spark, releases):
    for n in (1, 2, 3):
        releases.publish(str(n), numbers(spark, n))
        assert seen(releases) == [[n, n], [n, 10 * n]]
    pinned = releases.tables()["large"]
    releases.go_back("2")
    assert seen(releases) == [[2, 2], [2, 20]] and pinned.count() == 30
    folders = {e.release: e.path for e in releases.entries()}
    assert releases.remove_before("2") == [] and not os.path.exists(folders["1"]) and os.path.exists(folders["3"])
    states = {(r.release, r.state) for r in releases.history().collect()}
    assert states == {("1", "removed"), ("2", "current"), ("3", "kept")}
    releases.publish("4", numbers(spark, 4))
    assert releases.current() == "4" and seen(releases) == [[4, 4], [4, 40]]
    with pytest.raises(ValueError, match="no release"):
        releases.go_back("1")
    with pytest.raises(ValueError, match="published before"):
        releases.publish("3", numbers(spark, 5))
    releases.go_back("2")
    with pytest.raises(ValueError, match="still see"):
        releases.remove_before("4")


@pytest.mark.parametrize("earlier", [0, 1])
def test_a_stopped_publication_is_completed_by_the_next_run(spark, releases, earlier):
    if earlier:
        releases.publish("old", numbers(spark, 1))
    # An error stops the second table while it is written.
    broken = numbers(spark, 2) | {"large": spark.range(5).select("id", F.raise_error(F.lit("stopped")).cast("int").alias("n"))}
    with pytest.raises(Exception, match="stopped"):
        releases.publish("new", broken)
    assert releases.current() == ("old" if earlier else None)
    if earlier:
        assert seen(releases) == [[1, 1], [1, 10]]
    releases.publish("new", numbers(spark, 3))
    assert seen(releases) == [[3, 3], [3, 30]]


def test_files_of_others_and_shared_files_are_never_deleted(spark, releases):
    releases.publish("1", numbers(spark, 1))
    shared = next(e.path for e in releases.entries() if e.table_name == "small")
    releases.publish("2", {"small": shared, "large": numbers(spark, 2)["large"]})
    later = Releases(Warehouse(spark, releases.wh.root, releases.wh.database))
    left = later.remove_before("2")
    assert left == [e.path for e in later.entries() if e.release == "1" and e.table_name == "large"]
    assert os.path.exists(left[0]) and later.wh.table("small").count() == 1
