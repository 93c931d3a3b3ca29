import datetime as dt
import os
import tempfile
from types import SimpleNamespace

import pytest
from churnlens.plans.publish import publish_layers
from churnlens.session import shared_root
from churnlens.sources import exports
from churnlens.streaming.jobs import without_replays


def _tmp():
    return tempfile.mkdtemp(prefix="churnlens-test-", dir="/tmp")


def test_publish_layers(spark):
    root = _tmp()
    a = spark.range(3).withColumnRenamed("id", "x")
    out = {(r.model_name, r.layer): r.row_count for r in publish_layers({"a": a}, {"b": a.limit(2)}, root).collect()}
    assert out == {("a", "silver"): 3, ("b", "gold"): 2}
    assert spark.table("gold_b").count() == 2


def test_xml_export_round_trip(spark):
    path = f"{_tmp()}/xml"
    df = spark.createDataFrame([("P1", 4.98, None), ("P2", None, "web")], "promotion_id string, tenure_months double, promotion_channel string")
    exports.export_promotions_xml(df, path)
    back = sorted(map(tuple, exports.read_promotions_xml(spark, path, df.columns).collect()), key=str)
    assert back == [("P1", "4.98", None), ("P2", None, "web")]
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.startswith("part"))
    assert "<promotions>" in text and "<promotion>" in text


def test_a_second_run_resolves_nothing_more(spark, sf0001, tmp_path):
    from churnlens.plans import jobs

    first, second = (jobs.remediate_incidents(spark, sf0001, str(tmp_path)).collect() for _ in range(2))
    assert any(r.outcome == "auto_resolved" for r in first)
    assert sorted(second) == sorted(r for r in first if r.outcome != "auto_resolved")
    stored = [spark.read.parquet(f"{tmp_path}/{name}") for name in ("resolved", "escalations")]
    assert all(table.count() == table.select("id").distinct().count() for table in stored)


def test_a_cluster_must_name_its_shared_folder():
    def session(master, folder):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        settings = {"spark.checkpoint.dir": folder, "spark.sql.warehouse.dir": "/warehouse"}
        return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: settings[key]))

    assert shared_root(session("local[2]", None)) == "/warehouse"
    assert shared_root(session("yarn", "/shared")) == "/shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(session("yarn", None))


def test_whole_rows_are_shuffled_once_to_find_replays(spark, capsys):
    rows = spark.createDataFrame([("a", dt.datetime(2024, 1, 1), "x")], "invoice_id string, synced_at timestamp, payload string")
    found = without_replays(rows, rows.select("invoice_id", "synced_at").limit(0))
    found.explain()
    # The other two bring together each invoice's times.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") <= 3
    assert found.count() == 1
