"""Write repaired copies of the stores. Inputs are never modified, so an interrupted job is safe to rerun."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.levels import MEASURE_COLUMNS, SERIES_KEY, SNAPSHOT_KEY
from tierwatch.operators import repair
from tierwatch.operators.calendar import distinct_dates
from tierwatch.operators.cleaning import get_rows_missing_keys, parse_snapshots
from tierwatch.operators.history import compact_history
from tierwatch.operators.joins import KeyBloomFilter, salted_join
from tierwatch.operators.quality import explode_levels
from tierwatch.sinks.dated import DatePartitionedTable
from tierwatch.sinks.stores import HISTORY_SCHEMA, SNAPSHOT_SCHEMA
from tierwatch.sinks.tables import write_table
from tierwatch.sources.files import (
    classify_files,
    extract_snapshot_rows,
    filter_by_kind,
)
from tierwatch.storage import materialize


def repair_snapshots(
    snapshot_rows: DataFrame,
    history: DataFrame,
    files: DataFrame,
    holding_levels: DataFrame,
    folder: str,
) -> DataFrame:
    """Write a snapshot store of valid distributions only, with their ``origin``, to ``<folder>/snapshots``.

    Replaced rows, and the rows of distributions with no valid copy, go to ``<folder>/set_aside`` with
    reasons; rows missing a code or date go to ``<folder>/keyless``. Returns the stored rows, plus one row with
    null measures for each quarantined distribution.
    """
    snapshots = parse_snapshots(snapshot_rows)
    file_rows = extract_snapshot_rows(classify_files(filter_by_kind(files, "snapshot")))
    best_copies = repair.select_best_copies(
        snapshots, history, file_rows, holding_levels
    )
    is_quarantined = F.col("origin") == repair.QUARANTINED
    store = DatePartitionedTable(
        snapshots.sparkSession,
        f"{folder}/snapshots",
        f"{SNAPSHOT_SCHEMA}, origin string",
    )
    id_columns = {
        "row_id": F.expr("bigint(level_no)"),
        "download_id": F.expr("bigint(NULL)"),
    }
    valid = best_copies.where(~is_quarantined)
    store.replace(explode_levels(valid, "origin").withColumns(id_columns))
    store.clear(set(store.dates()) - set(distinct_dates(valid)))

    invalid = best_copies.dropna(subset="reasons").selectExpr(
        *SERIES_KEY, "origin AS replaced_by", "reasons"
    )
    original_rows = KeyBloomFilter(invalid.select(*SERIES_KEY)).possible(
        snapshots, *SERIES_KEY
    )
    write_table(salted_join(original_rows, invalid, SERIES_KEY), f"{folder}/set_aside")
    write_table(
        get_rows_missing_keys(snapshot_rows).hint("rebalance"), f"{folder}/keyless"
    )
    quarantined = best_copies.where(is_quarantined).select(*SERIES_KEY, "origin")
    return (
        store.read()
        .select(*SNAPSHOT_KEY, *MEASURE_COLUMNS, "origin")
        .unionByName(quarantined, allowMissingColumns=True)
    )


def repair_history_codes(
    history: DataFrame, snapshots: DataFrame, folder: str
) -> DatePartitionedTable:
    """Write a history store to ``<folder>/history`` with the codes' missing leading zeros restored.

    The evidence and decision for each candidate code are written to ``<folder>/candidates``.
    """
    compacted = materialize(compact_history(history, "row_id"))
    candidates = write_table(
        repair.find_code_candidates(compacted, snapshots), f"{folder}/candidates"
    )
    store = DatePartitionedTable(
        history.sparkSession,
        f"{folder}/history",
        f"{HISTORY_SCHEMA}, moved_from string",
    )
    store.replace(repair.remap_codes(compacted, candidates))
    return store
