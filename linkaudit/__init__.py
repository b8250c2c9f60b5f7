"""Record-link audit on Spark.

The library compares the decisions of an entity-matching system (links from
local authority records to registry records) with independent link sets,
checks human review decisions, flags doubtful links from names, life dates and
MARC subfields, translates identifiers for partner export and reports
progress.  Every operator is a lazy ``DataFrame -> DataFrame`` function built
from Spark's built-in column expressions.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
