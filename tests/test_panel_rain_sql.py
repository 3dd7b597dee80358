import pytest

from odoframe.plans import panel, panel_sql, rainfall, rainfall_sql
from tests.compare import assert_same_rows

CASES = [
    (panel, "clean_panel", panel_sql.CLEAN_PANEL_SQL),
    (panel, "panel_coverage_by_region", panel_sql.PANEL_COVERAGE_SQL),
    (panel, "panel_missingness_patterns", panel_sql.PANEL_MISSINGNESS_SQL),
    (panel, "panel_cardinality", panel_sql.PANEL_CARDINALITY_SQL),
    (panel, "describe_panel", panel_sql.PANEL_SUMMARY_SQL),
    (panel, "panel_long", panel_sql.PANEL_LONG_SQL),
    (panel, "panel_scaled_long", panel_sql.PANEL_SCALED_LONG_SQL),
    (panel, "panel_box_stats", panel_sql.PANEL_BOX_STATS_SQL),
    (panel, "panel_outlier_context", panel_sql.PANEL_OUTLIER_CONTEXT_SQL),
    (panel, "panel_correlations", panel_sql.PANEL_CORRELATIONS_SQL),
    (panel, "panel_vodka_vs_rest", panel_sql.PANEL_VODKA_VS_REST_SQL),
    (rainfall, "rain_monthly_series", rainfall_sql.RAIN_MONTHLY_SERIES_SQL),
    (rainfall, "rain_season_long", rainfall_sql.RAIN_SEASON_LONG_SQL),
    (rainfall, "rain_sampled_years_profile", rainfall_sql.RAIN_SAMPLED_YEARS_PROFILE_SQL),
    (rainfall, "rain_season_consistency", rainfall_sql.RAIN_SEASON_CONSISTENCY_SQL),
    (rainfall, "describe_rainfall", rainfall_sql.RAIN_SUMMARY_SQL),
    (rainfall, "rain_correlations", rainfall_sql.RAIN_CORRELATIONS_SQL),
    (rainfall, "rain_trend_diagnostics", rainfall_sql.RAIN_TREND_DIAGNOSTICS_SQL),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql_statement(spark, request, tables, module, name, sql):
    d = request.getfixturevalue(tables)
    assert_same_rows(getattr(module, name)(spark, d), d, sql)


MORE = [
    (rainfall, "rain_histograms", rainfall_sql.RAIN_HISTOGRAMS_SQL, 1e-9),
    (panel, "panel_polynomial_residuals", panel_sql.PANEL_POLYNOMIAL_RESIDUALS_SQL, 1e-6),
    (panel, "panel_ecdf_normal", panel_sql.PANEL_ECDF_NORMAL_SQL, 1e-9),
    (rainfall, "rain_ecdf_normal", rainfall_sql.RAIN_ECDF_NORMAL_SQL, 1e-9),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("module,name,sql,rel", MORE, ids=[c[1] for c in MORE])
def test_more_statements(spark, request, tables, module, name, sql, rel):
    d = request.getfixturevalue(tables)
    assert_same_rows(getattr(module, name)(spark, d), d, sql, rel=rel, abs_=1e-6)
