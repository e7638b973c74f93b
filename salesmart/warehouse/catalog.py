"""Publish stored tables as named views in the Spark catalog.

The views are visible to all sessions in the same application, and to other applications that share a metastore.
"""

from __future__ import annotations

from salesmart.storage.files import qualify_path
from salesmart.storage.table import Table


def publish_view(table: Table, name: str) -> None:
    """Atomically point the view `name` at the data folders of the table's latest version."""
    spark, version = table.spark, table.version()
    if version.folders:
        path_glob = (
            f"{qualify_path(spark, table.data_folder)}/{{{','.join(version.folders)}}}"
        )
        query = f"SELECT {', '.join(version.schema.names)} FROM parquet.`{path_glob}`"
    else:
        null_columns = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in version.schema
        ]
        query = f"SELECT {', '.join(null_columns)} WHERE false"
    # CREATE OR REPLACE would drop the view first, so a concurrent query could fail to find it.
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
    )
