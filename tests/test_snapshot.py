import datetime

from spark_enrich.operators.snapshot import merge_snapshot, read_snapshot
from spark_enrich.session import fresh_dir

T0 = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
SCHEMA = "company_id string, listing string, title string, page_id long, fetched_at timestamp, pos int, n_versions long"


def test_merge_keeps_latest_version_and_counts_all(spark):
    path = fresh_dir(spark, "t-snapshot")
    first = spark.createDataFrame([
        ("c1", "portfolio", "Old", 1, T0, 0, 1),
        ("c1", "portfolio", "Mid", 2, T0 + datetime.timedelta(days=1), 0, 1),
        ("c1", "divestments", "Div", 3, T0, 5, 1),
    ], SCHEMA)
    merge_snapshot(spark, first, path)
    # A late page (older fetch time) arrives after a newer one; ties on time go to the larger page id.
    second = spark.createDataFrame([
        ("c1", "portfolio", "Late", 4, T0, 0, 1),
        ("c1", "divestments", "Tie", 9, T0, 1, 1),
    ], SCHEMA)
    merged = merge_snapshot(spark, second, path)
    got = {(r.company_id, r.listing): (r.title, r.page_id, r.n_versions) for r in merged.collect()}
    assert got == {("c1", "portfolio"): ("Mid", 2, 3), ("c1", "divestments"): ("Tie", 9, 2)}
    current, version = read_snapshot(spark, path)
    assert version == 2 and current.count() == 2
