"""Query registry, keyed by name. Each query takes a SparkSession and an exported dataset directory."""

import inspect

from cirrolake.analytics import queries as analytics
from cirrolake.maintenance import queries as maintenance
from cirrolake.models import queries as models
from cirrolake.plans import queries as plans
from cirrolake.quality import queries as quality
from cirrolake.streaming import queries as streaming

QUERIES = {
    name: function
    for module in (plans, quality, maintenance, analytics, models, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
