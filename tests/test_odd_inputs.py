"""Inputs that are easy to get wrong: part files, unreadable values, invalid JSON, odd names."""

import os
from datetime import datetime

import pytest

from govlens import jobs, schemas
from govlens.operators import findings, lineage
from govlens.sources.metadata import cast_to_schema, validate


def test_streams_read_part_files_and_late_rows(spark, small_dir, workdir):
    """Shuffled part files, so that later files hold earlier rows, count like one file."""
    log = spark.read.schema(schemas.ACCESS_HISTORY).parquet(f"{small_dir}/access_history.parquet")
    log.repartition(3, "QUERY_ID").write.parquet(f"{workdir}/access_history.parquet")
    want = log.dropDuplicates(["QUERY_ID"]).count()
    for folder in (small_dir, workdir):
        got = jobs.access_stream_hourly(spark, folder, f"{workdir}/run-{os.path.basename(folder)}")
        assert got.groupBy().sum("QUERIES").first()[0] == want
    again = jobs.access_stream_hourly(spark, workdir, f"{workdir}/run-{os.path.basename(workdir)}")
    assert again.groupBy().sum("QUERIES").first()[0] == want


def test_unreadable_value_is_a_reason(spark):
    rows = spark.createDataFrame([("1", "soon"), ("2", None), ("3", "2026-01-01 00:00:00")], "TABLE_ID string, DELETED string")
    checked = validate(cast_to_schema(rows, schemas.CATALOG_TABLES), ["TABLE_ID"])
    assert {r.TABLE_ID: r.REASON for r in checked.collect()} == {1: "unreadable DELETED", 2: None, 3: None}


def test_lineage_names_lose_all_white_space(spark):
    edges = spark.createDataFrame([("\tA.B.C \n", "TABLE", " A.B.D", "TABLE")], "SOURCE_OBJECT_NAME string, SOURCE_DOMAIN string, TARGET_OBJECT_NAME string, TARGET_DOMAIN string")
    row = lineage.trimmed_edges(edges).first()
    assert (row.SOURCE_OBJECT_NAME, row.TARGET_OBJECT_NAME) == ("A.B.C", "A.B.D")


def test_findings_count_the_rows(spark):
    rows = [(1, "s", "THREAT", None, "OPEN", datetime(2026, 1, 1)), (2, "s", "THREAT", "LOW", "IGNORED", datetime(2026, 1, 2)), (3, "t", "CUSTOM", "UNKNOWN", "OPEN", datetime(2026, 1, 3))]
    table = spark.createDataFrame(rows, "FINDING_ID long, SCANNER_NAME string, SCANNER_TYPE string, SEVERITY string, STATE string, CREATED_ON timestamp_ntz")
    assert dict(map(tuple, findings.findings_by_severity(table).collect())) == {"UNKNOWN": 2, "LOW": 1}
    assert [r.FINDING_ID for r in findings.recent_findings(table, 2).collect()] == [3, 2]


def test_cluster_needs_a_shared_folder(monkeypatch):
    from types import SimpleNamespace

    from govlens import session

    def fake(master, conf=None, own=None):
        sc = SimpleNamespace(master=master, getConf=lambda: {session.CHECKPOINT_CONF: conf} if conf else {}, getCheckpointDir=lambda: own,
                             setCheckpointDir=lambda path: None)
        return SimpleNamespace(sparkContext=sc)
    assert session.ensure_checkpoint_dir(fake("spark://x", conf="hdfs:///c")) == "hdfs:///c"
    assert session.ensure_checkpoint_dir(fake("yarn", own="hdfs:///own")) == "hdfs:///own"
    with pytest.raises(ValueError):
        session.ensure_checkpoint_dir(fake("yarn"))
