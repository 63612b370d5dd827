"""Tables published by one Spark session are found and updated by the next."""

import subprocess
import sys

from tests.compare import data_dir

# Publishes two tables, then prints where they are and what they hold.
_RUN = """
import sys
from pyspark.sql import SparkSession
from retention.plans import accounts, jobs
from retention.sources.tables import dataset_dir
from retention.sources.versioned import read_merged
checkpoints, folder = sys.argv[1:3]
spark = (SparkSession.builder.master("local[2]").config("spark.checkpoint.dir", checkpoints)
         .config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate())
current = accounts.latest_account_per_customer(spark, folder).count()
days = jobs.daily_report_snapshot(spark, folder).count()
path = dataset_dir(spark, folder, "current_accounts")
added = [spark.read.parquet(f"{path}/changes={n}").count() for n in range(int(sys.argv[3]))]
print(path, current, days, read_merged(spark, path).count(), *added)
"""


def test_second_session_updates_the_same_tables(tmp_path):
    seen = []
    for runs in (1, 2):
        run = subprocess.run([sys.executable, "-c", _RUN, str(tmp_path), data_dir("sf0.001"), str(runs)],
                             capture_output=True, text=True, check=True)
        seen.append(run.stdout.split()[-4 - runs:])
    (_, customers, _, kept, added), again = seen
    assert customers == kept == added != "0"
    assert again == [*seen[0], "0"]  # the second run finds the first one's rows and adds none
