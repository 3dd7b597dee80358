import pytest

from odoframe.plans import feeds, feeds_sql, listings, listings_sql
from tests.compare import assert_same_rows

CASES = [
    (feeds, "list_feed_urls", feeds_sql.FEED_URLS_SQL),
    (feeds, "resolve_status_feed", feeds_sql.STATUS_FEED_URL_SQL),
    (feeds, "ingest_snapshots", feeds_sql.FLATTENED_SNAPSHOTS_SQL),
    (listings, "listing_price_density", listings_sql.PRICE_DENSITY_SQL),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql_statement(spark, request, tables, module, name, sql):
    d = request.getfixturevalue(tables)
    assert_same_rows(getattr(module, name)(spark, d), d, sql, rel=1e-9)
