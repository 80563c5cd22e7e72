"""Registry of all jobs by topic and name. A job takes a SparkSession and a source, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillstar import models, streaming
from tillstar.plans import customers, loading, products, publishing, quality, sales

Job = Callable[..., DataFrame]

TOPICS: dict[str, dict[str, Job]] = {
    package.__name__.rpartition(".")[2]: {
        name: getattr(package, name) for name in package.__all__
    }
    for package in (
        loading,
        quality,
        sales,
        customers,
        products,
        publishing,
        streaming,
        models,
    )
}
JOBS: dict[str, Job] = {
    name: job for jobs in TOPICS.values() for name, job in jobs.items()
}
