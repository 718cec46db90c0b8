"""An append-only table made of named batches."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillhouse.schemas import TEXT, schema
from tillhouse.storage.location import Location

BATCH_COLUMN = "batch_name"


@dataclass(frozen=True)
class BatchFolder:
    """A Parquet table partitioned by batch name, Snappy-compressed by default.

    Each batch is written to a hidden staging directory and committed with an atomic rename.
    A batch name is committed only once, so rerunning a failed or completed job is idempotent.
    """

    location: Location
    schema: StructType
    compression: str = "snappy"

    def batches(self) -> list[str]:
        """Return the committed batch names in ascending order."""
        return [name.removeprefix(f"{BATCH_COLUMN}=") for name in self.location.names()]

    def has_batch(self, batch_name: str) -> bool:
        """Return whether a batch with this name has been committed."""
        return (self.location / f"{BATCH_COLUMN}={batch_name}").exists()

    def land(self, df: DataFrame, batch_name: str | Column) -> None:
        """Append `df` under `batch_name`, skipping batches that already exist.

        Pass a Column as `batch_name` to write several batches in one pass. Empty input creates no batch.
        """
        batch_df = df.select(*self.schema.names, lit(batch_name).alias(BATCH_COLUMN))
        with self.location.working_folder("_draft") as staging:
            batch_df.write.parquet(
                staging.uri,
                mode="append",
                partitionBy=BATCH_COLUMN,
                compression=self.compression,
            )
            for partition in staging.names():
                if not (self.location / partition).exists():
                    (staging / partition).move_to(self.location / partition)

    def read(self) -> DataFrame:
        """Read all batches, including the batch name column. Filtering on it enables partition pruning."""
        reader = self.location.spark.read.schema(
            schema(self.schema, **{BATCH_COLUMN: TEXT})
        )
        return reader.parquet(self.location.make_folder().uri)

    def read_batch(self, batch_name: str) -> DataFrame:
        """Read one batch, returning an empty DataFrame if it does not exist."""
        return self.read().filter(col(BATCH_COLUMN) == batch_name).drop(BATCH_COLUMN)
