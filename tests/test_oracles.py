"""Each job with a reference SQL statement matches it on the test tables.

The statements are independent SQL over the raw feeds, run in DuckDB; the jobs
run in Spark. Results are compared as multisets of rows.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from hoopline.plans import jobs
from hoopline.plans.oracles import oracle_statements
from tests.frames import assert_same_rows

FEEDS = ("franchises", "city_locations", "clutch_totals", "team_games", "schedule", "player_box", "lineup_units",
         "play_events", "shots", "matchups", "odds_pages", "odds_archive")

STATEMENTS = oracle_statements()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference_sql(spark, sf001, name):
    want = duck(sf001).execute(STATEMENTS[name]).df()
    got = getattr(jobs, name)(spark, sf001).toPandas()
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference_sql_on_odd_rows(spark, name):
    root = os.path.join(os.environ.get("TEST_DATA_DIR", ""), "odd")
    if not os.path.isdir(root):
        odd = os.path.join(os.path.dirname(os.environ.get("TEST_DATA_DIR", "")), "odd")
        if not os.path.isdir(odd):
            pytest.skip("no odd-row tables")
        root = odd
    want = duck(root).execute(STATEMENTS[name]).df()
    got = getattr(jobs, name)(spark, root).toPandas()
    assert_same_rows(got, want)
