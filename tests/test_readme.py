from tests.support.readme import run_example


def test_fraud_rule_example_runs(spark, awkward, capsys):
    run_example("/data/warehouse", awkward)
    assert "event_type" in capsys.readouterr().out
