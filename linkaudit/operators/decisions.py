"""Matcher decision classes and row selections on reports.

Comparisons are on exact text: ``Auto`` or `` 0`` are not ``auto`` or ``0``,
and a null never equals a value, so a null candidate count is a link and a
null decision is neither automatic class.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AUTO = "auto"
MANUAL = "manuel"
EXTERNAL = "externe"
NO_CANDIDATE = "0"
REGISTRY_REPO = "idref"


def is_auto() -> Column:
    return F.col("decision").eqNullSafe(AUTO)


def is_nolink() -> Column:
    """Zero candidates: the record has no counterpart."""
    return F.col("candidates").eqNullSafe(NO_CANDIDATE)


def decision_class() -> Column:
    """'auto_link', 'auto_nolink' or 'non_auto' for a report row."""
    return (F.when(is_auto() & ~is_nolink(), F.lit("auto_link"))
            .when(is_auto() & is_nolink(), F.lit("auto_nolink"))
            .otherwise(F.lit("non_auto")))


def classify_decisions(reports: DataFrame) -> DataFrame:
    """Every report row with its class; the classes partition the rows."""
    return reports.withColumn("class", decision_class())


def auto_links(reports: DataFrame) -> DataFrame:
    return reports.where(is_auto() & ~is_nolink())


def auto_nolinks(reports: DataFrame) -> DataFrame:
    return reports.where(is_auto() & is_nolink())


def non_auto(reports: DataFrame) -> DataFrame:
    return reports.where(~is_auto())


def manual_decisions(reports: DataFrame) -> DataFrame:
    """Decisions made by hand (exactly 'manuel'), links and no-links alike."""
    return reports.where(F.col("decision") == MANUAL)


def nolinks_to_review(reports: DataFrame) -> DataFrame:
    """No-links not made by the automatic pass (a null decision is kept)."""
    return reports.where(is_nolink() & ~is_auto())


def in_scope(decisions: Iterable[str] = (AUTO,), repo: str = REGISTRY_REPO) -> Column:
    """Whether the link checks apply: a chosen decision pointing into the
    registry.  Never null, and written as plain conjuncts (null checks,
    ``IN`` and equality) so that a filter on it reaches the Parquet scan."""
    decision, target_repo = F.col("decision"), F.col("target_repo")
    return (decision.isNotNull() & target_repo.isNotNull()
            & decision.isin(list(decisions)) & (target_repo == repo))


def validation_scope(reports: DataFrame, decisions: Iterable[str] = (AUTO,),
                     repo: str = REGISTRY_REPO) -> DataFrame:
    return reports.withColumn("in_scope", in_scope(decisions, repo))
