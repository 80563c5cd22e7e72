"""Persistent views without a metastore: their SQL is stored alongside the warehouse tables."""

import uuid

from pyspark.sql import SparkSession

from tillstar.sources.folders import Folder


class StoredViews:
    """The views of the warehouse in `folder`, stored as `views/<name>.<number>.sql`. The latest version is used."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, f"{str(folder).rstrip('/')}/views")

    def definitions(self) -> dict[str, str]:
        latest_files = {
            file.partition(".")[0]: file
            for file in self._folder.names()
            if file.endswith(".sql")
        }
        return {
            name: self._folder.read_text(file) for name, file in latest_files.items()
        }

    def define(self, name: str, query: str) -> None:
        """Create or replace a view atomically, so readers never see a partial definition."""
        if self.definitions().get(name) != query:
            temp_name = f"_{uuid.uuid4().hex}"
            final_name = f"{name}.{len(self._folder.names()):08d}.sql"
            self._folder.write_text(temp_name, query)
            source, target = (
                Folder(self._spark, f"{self._folder.path}/{file}")
                for file in (temp_name, final_name)
            )
            source.move_to(target)
