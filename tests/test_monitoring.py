"""Rolling profiles from stored summaries stay near an exact pass; drift and thresholds equal their SQL."""

import datetime as dt
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from benchlab.plans import monitoring
from benchlab.plans.capture import load_roles
from benchlab.sources.tables import read_table
from tests.compare import compare, duck


@pytest.mark.parametrize("job,sql", [(monitoring.feature_drifts, monitoring.FEATURE_DRIFTS_SQL),
                                     (monitoring.alarm_thresholds, monitoring.ALARM_THRESHOLDS_SQL)])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_same_as_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert compare(job(spark, tables), duck(tables), sql) == []


def _exact(rows, feature, day):
    values = [r[feature] for r in rows if 0 <= (day - r["day"]).days < 7]
    return [v for v in values if v is not None and v == v], len(values)


def test_rolling_profile_from_two_batches(spark, small):
    conn, roles = read_table(spark, small, "connections"), load_roles(spark, small)
    store, parts = tempfile.mkdtemp(prefix="summaries-"), tempfile.mkdtemp(prefix="deliveries-")
    read_table(spark, small, "schema_lines").write.parquet(f"{parts}/0/schema_lines.parquet")
    read_table(spark, small, "schema_lines").write.parquet(f"{parts}/1/schema_lines.parquet")
    for i in range(2):
        conn.where(F.abs(F.hash("conn_id")) % 2 == i).write.parquet(f"{parts}/{i}/connections.parquet")
        for _ in range(2):  # a batch that comes again changes nothing
            monitoring.summarise_arrivals(spark, f"{parts}/{i}", store, str(i))
    got = {(r.day, r.feature): r for r in monitoring.stored_profile(spark, store).collect()}
    rows = [r.asDict() for r in conn.select(F.to_date("received_at").alias("day"), *roles.features).collect()]
    days = sorted({r["day"] for r in rows})
    assert set(got) == {(d, c) for d in days for c in roles.features} and isinstance(days[0], dt.date)
    for day in days[:: 5]:
        for c in roles.features:
            r, (values, total) = got[day, c], _exact(rows, c, day)
            assert (r.n, r.n_missing) == (len(values), total - len(values))
            distinct = len(set(values))
            assert abs(r.approx_distinct - distinct) <= max(1, 0.05 * distinct)
            for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
                if c not in roles.continuous or not values:
                    assert r[name] is None
                    continue
                low, high = sum(v < r[name] for v in values) + 1, sum(v <= r[name] for v in values)
                slack = 0.01 * len(values) + 1
                assert low - slack <= p * len(values) <= high + slack and not math.isnan(r[name])
