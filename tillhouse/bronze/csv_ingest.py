"""Ingest CSV till files into bronze and quarantine malformed lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.schemas import RAW_CSV_LINES, TILL_LINE
from tillhouse.session import run_in_parallel
from tillhouse.sources.till_csv import MALFORMED, OK, parse_csv_lines
from tillhouse.storage.warehouse import Warehouse


def ingest_csv_lines(
    lines: DataFrame, warehouse: Warehouse, batch_id: str
) -> DataFrame:
    """Append well-formed lines to bronze and malformed lines, with their raw text, to a quarantine table.

    Returns the stored batch: every line with its `status` and, for valid lines, the eleven parsed columns.
    """
    bronze_table = warehouse.bronze_csv_transactions
    quarantine_table = warehouse.bronze("csv_quarantine", RAW_CSV_LINES)
    parsed = parse_csv_lines(lines)
    run_in_parallel(
        warehouse.spark,
        [
            lambda: bronze_table.land(parsed.filter(col("status") == OK), batch_id),
            lambda: quarantine_table.land(
                parsed.filter(col("status") == MALFORMED), batch_id
            ),
        ],
    )
    valid = bronze_table.read_batch(batch_id).withColumn("status", lit(OK))
    malformed = quarantine_table.read_batch(batch_id).withColumn(
        "status", lit(MALFORMED)
    )
    return valid.unionByName(malformed, allowMissingColumns=True).select(
        "line_id", "file_name", "status", *TILL_LINE.names
    )
