"""Reference DuckDB statements used to verify each query that can be expressed in SQL."""

from wagelake.plans.loading import sql as loading
from wagelake.plans.monitoring import sql as monitoring
from wagelake.plans.people import sql as people
from wagelake.plans.quality import sql as quality
from wagelake.plans.reports import sql as reports
from wagelake.plans.serving import sql as serving
from wagelake.plans.upkeep import sql as upkeep
from wagelake.queries import QUERIES
from wagelake.streaming import sql as streaming

STATEMENTS = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in (
        loading,
        monitoring,
        people,
        quality,
        reports,
        serving,
        upkeep,
        streaming,
    )
    if hasattr(module, name.upper())
}
