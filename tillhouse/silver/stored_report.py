"""Persist silver run metrics and expose them as catalog tables."""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.schemas import LONG, TEXT, schema
from tillhouse.storage.catalog import register_json
from tillhouse.storage.location import Location
from tillhouse.storage.table import Table

REPORT = schema(load_stamp=TEXT, measure=TEXT, column_name=TEXT, figure=LONG)

# Maps each metric name to a single count or to per-column counts.
Metrics = Mapping[str, int | Mapping[str, int]]


@dataclass(frozen=True)
class StoredReport:
    """Run metrics for a silver table, registered in the catalog as `<table>_report`.

    Each run produces only a few dozen metrics, so they are stored as small, immutable JSON Lines files.
    """

    table: Table

    @property
    def _location(self) -> Location:
        return Location(self.table.location.spark, f"{self.table.location.uri}_report")

    def has(self, entry_name: str) -> bool:
        """Return whether an entry with this name exists."""
        return (self._location / f"{entry_name}.json").exists()

    def add(self, entry_name: str, load_stamp: str, metrics: Metrics) -> None:
        """Write the metrics for a load, unless an entry with this name already exists."""
        if not self.has(entry_name):
            json_lines = (
                json.dumps(dict(zip(REPORT.names, (load_stamp, *row))))
                for row in _rows(metrics)
            )
            self._location.publish_text(f"{entry_name}.json", "\n".join(json_lines))
        self.register()

    def read(self) -> DataFrame:
        """Read the metrics for all recorded runs."""
        return self._location.spark.table(self.register())

    def register(self) -> str:
        """Register the report in the catalog and return its table name."""
        name = f"{self.table.name}_report"
        register_json(name, self._location.make_folder(), REPORT)
        return name


def _rows(metrics: Metrics) -> Iterable[tuple[str, str | None, int]]:
    for metric_name, value in metrics.items():
        counts_by_column = value if isinstance(value, Mapping) else {None: value}
        yield from (
            (metric_name, column, count) for column, count in counts_by_column.items()
        )
