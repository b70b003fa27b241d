"""Landed files are read in blocks by several tasks, and their lines keep their numbers."""

from __future__ import annotations

from shoplytics.streaming.ingest import read_quarantine, run_view_file_ingest


def test_lines_of_a_file_read_in_blocks(spark, tmp_path):
    # Made-up views; every tenth line of the long file has a field too few.
    header = "session_id,customer_id,product_id,view_timestamp"
    rows = [f"{i},1,{i % 7},2027-01-03T08:15:00.5" if i % 10 else f"{i},1,2" for i in range(1, 2001)]
    files = {"long file.csv": "\r\n".join([header, *rows]) + "\r\n", "short+1.csv": f"{header}\n\n5,,6,\n", "none.csv": ""}
    folder = tmp_path / "landing" / "browsing" / "dt=2027-01-03"
    folder.mkdir(parents=True)
    for name, text in files.items():
        (folder / name).write_text(text, newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        places = [str(tmp_path / name) for name in ("landing", "views", "bad", "progress")]
        views = run_view_file_ingest(spark, *places)
        assert sorted(r.session_id for r in views.collect()) == sorted([5, *range(1, 2001)])
        bad = {(r.file_name, r.line_no, r.line) for r in read_quarantine(spark, places[2]).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    name = "browsing/dt=2027-01-03/long file.csv"
    assert bad == {(name, i + 1, f"{i},1,2\r") for i in range(10, 2001, 10)}
