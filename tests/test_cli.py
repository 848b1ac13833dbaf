"""The command line lists every query and runs one by name."""

from ordermart import __main__ as cli


def test_every_query_is_listed(capsys):
    names = set(cli.available())
    assert {"region_performance", "kpi_cards", "sales_fact", "dashboard_refresh", "late_arrivals"} <= names
    assert cli.main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert listed == names


def test_run_and_write(spark, sf001, tmp_path, capsys):
    out = str(tmp_path / "tiers")
    assert cli.main(["repeat_customer_tiers", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 4
