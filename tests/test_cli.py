"""The command line lists the named jobs and runs one."""

import subprocess
import sys


def test_list_names_every_job():
    out = subprocess.run([sys.executable, "-m", "tallyard", "list"], capture_output=True,
                         text=True, check=True, timeout=120).stdout
    names = {line.split()[0] for line in out.splitlines() if line.strip()}
    assert {"top_products", "build_star", "publish_reports", "wh_sale"} <= names


def test_build_leaves_readable_tables_in_the_chosen_folder(spark, sf0001, tmp_path):
    from tallyard.__main__ import main
    for _ in range(2):  # the second run replaces the tables of the first
        main(["build", "star", "--data", sf0001, "--into", str(tmp_path / "star")])
    fact = spark.read.parquet(str(tmp_path / "star" / "fact_sales"))
    assert fact.count() >= spark.read.parquet(f"{sf0001}/pet_feed.parquet").count()
    main(["sql", "SELECT count(*) AS n FROM fact_sales", "--data", sf0001, "--out", str(tmp_path / "n")])
    stored = spark.read.parquet(f"{sf0001}/fact_sales.parquet").count()
    assert spark.read.parquet(str(tmp_path / "n")).first().n == stored
