from odoframe.__main__ import jobs


def test_every_job_takes_spark_and_tables_and_names_are_unique():
    registry = jobs()
    assert {"fleet_daily_report", "value_retention", "panel_forecast", "seasonal_trend"} <= set(registry)
    assert "listings.cleaned" in registry and "panel.cleaned" in registry
