"""Publishing the trusted mart: outcomes, quarantine, and what a failed run leaves behind."""

import uuid

import pytest
from pyspark.sql import functions as F

from starmart.plans import publish
from starmart.plans.refresh import MART_TABLES, MartValidationError
from starmart.schemas import TABLES
from starmart.sources.releases import Releases
from starmart.sources.tables import read_source
from starmart.sources.warehouse import Warehouse


def test_every_line_is_published_or_quarantined_and_a_failed_run_changes_nothing(spark, odd, work_dir, monkeypatch):
    wh = Warehouse(spark, work_dir, f"publish_{uuid.uuid4().hex[:8]}")
    releases = Releases(wh)
    staging = {t: read_source(spark, odd, t) for t in TABLES}
    lines = {r.outcome: r.lines for r in publish.publish_into(releases, staging, "first").collect()}
    assert sum(lines.values()) == staging["order_details"].count()
    assert wh.table("fact_sales").count() == lines["published"] > 0
    held = {r.outcome: r["count"] for r in wh.table("quarantined_lines").groupBy("outcome").count().collect()}
    assert held == {k: n for k, n in lines.items() if k != "published"}
    products = wh.table("dim_products")
    assert products.count() == products.select("product_id").distinct().count()

    rows = lambda: {n: wh.table(n).count() for n in [*MART_TABLES, "quarantined_lines"]}
    before = rows()
    # A line lost on the way must stop the run.
    judged = publish.judged_lines
    with monkeypatch.context() as lossy:
        lossy.setattr(publish, "judged_lines", lambda *tables: judged(*tables).where(F.col("outcome") == "published"))
        with pytest.raises(MartValidationError, match="row_count"):
            publish.publish_into(releases, staging, "second")
    assert releases.current() == "first" and rows() == before

    # A run that stops while its tables are added shows readers none of them, and the next run completes it.
    fewer = staging | {"order_details": staging["order_details"].limit(20), "shippers": staging["shippers"].limit(1)}
    with monkeypatch.context() as stopped:
        stopped.setattr(releases, "_show", lambda name: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            publish.publish_into(releases, fewer, "second")
    assert releases.current() == "first" and rows() == before
    publish.publish_into(releases, fewer, "second")
    after = rows()
    assert after["dim_shippers"] == 1 and after["fact_sales"] + after["quarantined_lines"] == 20
