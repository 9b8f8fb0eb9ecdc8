"""A stopped streaming job goes on in a new Spark application where it stopped."""

import os
import subprocess
import sys
from pathlib import Path

JOB = '''
import sys
from netscope.session import build_session
from netscope.streaming.live import live_trip_counts

spark = build_session("local[2]", extra={"spark.checkpoint.dir": sys.argv[1], "netscope.stream.run": "nightly",
                                         "spark.sql.shuffle.partitions": "2"})
for hour in sys.argv[3:]:  # trips made up for the test
    spark.sql(f"""SELECT 's' scenario, '1_{hour}' trip_id, '1' person, '7:00:00' dep_time, '0:10:00' trav_time,
        5D traveled_distance, 'car' longest_distance_mode, 'home' end_activity_type, 'R' start_regional_council,
        'R' end_regional_council, 'A' start_sa2, 'A' end_sa2, TIMESTAMP_NTZ '2030-01-01 {hour}:30:00' logged_at
        """).write.mode("append").parquet(sys.argv[2] + "/joined_trips.parquet")
rows = live_trip_counts(spark, sys.argv[2]).collect()
print("COUNTS", sorted((r.window_start.hour, r.trips) for r in rows))
'''


def test_second_application_counts_only_new_files(scratch):
    def run(*hours):
        out = subprocess.run([sys.executable, "-c", JOB, f"{scratch}/shared", f"{scratch}/data", *hours],
                             capture_output=True, text=True, timeout=300,
                             env=os.environ | {"PYTHONPATH": str(Path(__file__).parent.parent)})
        assert out.returncode == 0, out.stderr[-2000:]
        return out.stdout.split("COUNTS ")[1].strip()

    assert run("07", "08") == "[(7, 1), (8, 1)]"
    for old in Path(f"{scratch}/data/joined_trips.parquet").glob("part-*"):
        old.rename(f"{scratch}/{old.name}")  # archived between the two runs
    assert run("08") == "[(7, 1), (8, 2)]"
