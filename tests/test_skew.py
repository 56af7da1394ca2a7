"""Results hold when one seeker owns a third of the log.

Joins are forced to shuffle (no broadcast) and AQE may split any partition
over a tiny threshold, so the hot seeker goes through the shuffled paths a
large cluster would use.
"""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from caseload.plans import common, history
from tests.compare import assert_same, duck

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture()
def skewed_root(small_dir, tmp_path):
    """A copy of the small tables where every third log row moves to one seeker."""
    root = str(tmp_path / "skewed")
    shutil.copytree(small_dir, root)
    table = pq.read_table(os.path.join(small_dir, "status_history.parquet"))
    hot = pq.read_table(os.path.join(small_dir, "seekers.parquet")).column("seeker_id")[0]
    every_third = pa.array([i % 3 == 0 for i in range(table.num_rows)])
    seeker = pc.if_else(every_third, pa.scalar(hot.as_py(), pa.int64()), table.column("seeker_id"))
    skewed = table.set_column(table.schema.get_field_index("seeker_id"), "seeker_id", seeker)
    target = os.path.join(root, "status_history.parquet")
    os.chmod(root, 0o755)
    if os.path.exists(target):
        os.chmod(target, 0o644)
    pq.write_table(skewed, target)
    return root


@pytest.fixture()
def skew_session(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("job,sql", [
    (lambda s, r: common.intervals_from(s, r), common.STATE_INTERVALS_SQL),
    (history.inconsistent_transitions, history.INCONSISTENT_TRANSITIONS_SQL),
    (history.long_open_stays, history.LONG_OPEN_STAYS_SQL),
])
def test_hot_seeker_with_split_partitions(skew_session, skewed_root, job, sql):
    expected = duck(skewed_root).execute(sql).fetchall()
    got = job(skew_session, skewed_root).collect()
    assert_same(got, expected)
