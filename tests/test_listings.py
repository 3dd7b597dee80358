import pytest

from odoframe.plans import listings, listings_sql
from tests.compare import assert_same_rows

CASES = [
    ("clean_listings", listings_sql.CLEAN_LISTINGS_SQL),
    ("describe_listings", listings_sql.LISTING_SUMMARY_SQL),
    ("listing_column_profile", listings_sql.LISTING_COLUMN_PROFILE_SQL),
    ("listing_cardinality", listings_sql.LISTING_CARDINALITY_SQL),
    ("listing_value_counts", listings_sql.LISTING_VALUE_COUNTS_SQL),
    ("listing_correlations", listings_sql.LISTING_CORRELATIONS_SQL),
    ("frequent_models", listings_sql.FREQUENT_MODELS_SQL),
    ("mileage_tiers", listings_sql.MILEAGE_TIERS_SQL),
    ("model_tier_median_grid", listings_sql.MODEL_TIER_MEDIAN_GRID_SQL),
    ("tier_retention_ranks", listings_sql.TIER_RETENTION_RANKS_SQL),
    ("value_retention", listings_sql.VALUE_RETENTION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, sf001, name, sql):
    assert_same_rows(getattr(listings, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(listings, name)(spark, odd), odd, sql)


def test_order_one_residuals(spark, sf001):
    df = listings.price_mileage_residuals(spark, sf001).where("`order` = 1")
    assert_same_rows(df, sf001, listings_sql.PRICE_MILEAGE_RESIDUALS_ORDER1_SQL, rel=1e-6, abs_=1e-4)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_histograms_and_residuals(spark, request, tables):
    d = request.getfixturevalue(tables)
    assert_same_rows(listings.listing_histograms(spark, d), d, listings_sql.LISTING_HISTOGRAMS_SQL, rel=1e-9)
    assert_same_rows(listings.price_mileage_residuals(spark, d), d, listings_sql.PRICE_MILEAGE_RESIDUALS_SQL,
                     rel=1e-6, abs_=1e-4)
    assert_same_rows(listings.listing_price_ecdf_normal(spark, d), d, listings_sql.PRICE_ECDF_NORMAL_SQL, rel=1e-9)
