"""Plans read only the columns they use and compute each distance once."""

import re

import pytest

from linkaudit.plans import direct_partner, validation
from tests.conftest import data_dir

SMALL = str(data_dir() / "sf0.001")


@pytest.fixture
def whole_plans(spark):
    """Plans are printed with all columns."""
    settings = ("spark.sql.debug.maxToStringFields", "spark.sql.maxMetadataStringLength")
    for name in settings:
        spark.conf.set(name, "10000")
    yield
    for name in settings:
        spark.conf.unset(name)


def _report_columns(df) -> set[str]:
    """Columns read by the scans of the report table (the one with ``target_repo`` or ``decision``)."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = [set(re.findall(r"(\w+):", s)) for s in re.findall(r"link_reports.*?ReadSchema: struct<(.*?)>", plan)]
    assert schemas
    return set.union(*schemas)


@pytest.mark.parametrize("query, wanted", [
    (direct_partner.benchmark_matrix, {"source_id", "target_id", "candidates", "decision"}),
    (validation.lookup_share, {"target_id", "decision", "target_repo", "source_heading", "target_heading"}),
])
def test_counts_read_narrow_reports(spark, whole_plans, query, wanted):
    assert _report_columns(query(spark, SMALL)) == wanted


def test_every_distance_is_computed_once(spark, whole_plans):
    plan = validation.validate_links(spark, SMALL)._jdf.queryExecution().optimizedPlan().toString()
    # heading, corporate name, meeting place and meeting title
    assert plan.count("levenshtein(") == 4
