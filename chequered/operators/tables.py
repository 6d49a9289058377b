"""Writing and maintaining Parquet tables: snapshots, partitioned tables and upserts.

Tables live at paths and are written with the DataFrame writer. Plain Parquet
has no row-level MERGE, so an upsert reads only the partitions its source
touches, combines them with the source, and overwrites exactly those
partitions (dynamic partition overwrite, set per write so the session's own
setting never matters). The partition must be a function of the merge key, so
a replaced row never leaves a copy behind in another folder.

Spark empties a folder before it moves the new files in. So merged rows are first
written beside the table, and only then put in place. If the job is stopped in
between, the next upsert of the table finds them there and finishes the swap.

Catalog helpers create a namespace (database) at a location and register
tables by path as external tables, so SQL users can query them by name.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chequered.operators.dedupe import check_merge_keys


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when the folder at ``path`` holds a data file, whether or not its writer left a success marker."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():  # ends at the first data file
        if not files.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def read_table(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a stored table by path; pass the schema so partition columns keep their types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace a whole table."""
    df.write.mode("overwrite").parquet(path)


def _gathered(df: DataFrame, partition_col: str) -> DataFrame:
    """Rows of one folder brought into few tasks, so that not every task writes a file into every folder.

    Spark splits a folder's rows again where they are many.
    """
    return df.hint("rebalance", F.col(partition_col))


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace a whole table, laid out in one folder per value of ``partition_col``."""
    (_gathered(df, partition_col).write.mode("overwrite").option("partitionOverwriteMode", "static")
       .partitionBy(partition_col).parquet(path))


def overwrite_partitions(df: DataFrame, path: str, partition_col: str, gathered: bool = False) -> None:
    """Replace only the partitions present in ``df``; other partitions keep their files.

    ``gathered``: each partition's rows are in one task already, and need no shuffle.
    """
    ((df if gathered else _gathered(df, partition_col)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col).parquet(path))


def _create(df: DataFrame, path: str, partition_col: str | None) -> None:
    # Appending never replaces rows, should another writer have been faster.
    if partition_col is None:
        df.write.mode("append").parquet(path)
    else:
        _gathered(df, partition_col).write.mode("append").partitionBy(partition_col).parquet(path)


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as it takes it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def _names_in(spark: SparkSession, path: str) -> list[str]:
    fs, where = _file_system(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(where)] if fs.exists(where) else []


def _mark(spark: SparkSession, path: str) -> None:
    fs, where = _file_system(spark, path)
    fs.create(where, True).close()


def _put_in_place(spark: SparkSession, swap: str, path: str) -> None:
    """Overwrite the table's partitions, or the table, with the rows of a prepared swap; can be repeated."""
    emptied = _names_in(spark, f"{swap}/emptied")
    folders = [name for name in [*_names_in(spark, f"{swap}/rows"), *emptied] if "=" in name]
    if not folders:
        write_snapshot(spark.read.parquet(f"{swap}/rows"), path)
        return
    if table_exists(spark, f"{swap}/rows"):
        (spark.read.parquet(f"{swap}/rows").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(folders[0].split("=")[0]).parquet(path))
    for name in emptied:
        if table_exists(spark, f"{path.rstrip('/')}/{name}"):
            none = spark.read.parquet(f"{path.rstrip('/')}/{name}").limit(0)
            spark.createDataFrame([], none.schema).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{name}")


def finish_swaps(spark: SparkSession, path: str) -> None:
    """Finish what a stopped upsert of the table at ``path`` had begun to put in place."""
    swaps = f"{path.rstrip('/')}.swaps"
    for name in _names_in(spark, swaps):
        steps = _names_in(spark, f"{swaps}/{name}")
        if "ready" in steps and "done" not in steps:
            _put_in_place(spark, f"{swaps}/{name}", path)
            _mark(spark, f"{swaps}/{name}/done")


def _swap_in(spark: SparkSession, merged: DataFrame, path: str, partition_col: str | None = None,
             touched: Sequence = ()) -> None:
    """Replace the touched partitions, or the whole table, by ``merged``; a touched partition without rows is emptied."""
    swap = f"{path.rstrip('/')}.swaps/{uuid4().hex}"
    if partition_col is None:
        merged.write.parquet(f"{swap}/rows")
    else:
        _gathered(merged, partition_col).write.partitionBy(partition_col).parquet(f"{swap}/rows")
        folders = {f"{partition_col}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for v in touched}
        for name in folders - {*_names_in(spark, f"{swap}/rows")}:
            _mark(spark, f"{swap}/emptied/{name}")
    _mark(spark, f"{swap}/ready")
    _put_in_place(spark, swap, path)
    fs, where = _file_system(spark, swap)
    fs.delete(where, True)  # made above


def _touched_values(df: DataFrame, removed: DataFrame | None, partition_col: str) -> list:
    """Partitions that source rows or removed keys fall in: at most one value for each partition of the table."""
    rows = df.select(partition_col)
    if removed is not None:
        rows = rows.union(removed.select(partition_col))
    return [r[0] for r in rows.distinct().collect()]


def _in_partitions(col: str, values: list) -> Column:
    """Whether ``col`` is one of these values, null included."""
    found = F.col(col).isin([v for v in values if v is not None])
    return found | F.col(col).isNull() if None in values else found


def upsert_rows(spark: SparkSession, source: DataFrame, path: str, keys: Sequence[str],
                partition_col: str | None = None, partition_of: Column | None = None,
                check: bool = True, removed_keys: DataFrame | None = None, all_removed: bool = False) -> None:
    """Merge ``source`` into the table at ``path``: matched keys are replaced whole, new keys inserted.

    Creates the table when missing. With ``check``, a source holding a NULL or a
    repeated key is refused before anything is written. ``removed_keys`` lists
    keys whose stored rows go, whether or not the source has new ones. Only the
    partitions that source and removed keys touch are read and rewritten.

    ``all_removed``: the removed keys include every key of the source, which is then
    worked out once, for its rows, and not again for its keys and partitions.
    """
    keys = list(keys)
    if check:
        check_merge_keys(source, keys)
    src = source if partition_col is None else source.withColumn(partition_col, partition_of)
    finish_swaps(spark, path)
    if not table_exists(spark, path):
        _create(src, path, partition_col)
        return
    target = read_table(spark, path, src.schema)
    lists = [] if all_removed else [src.select(*keys)]
    if removed_keys is not None:
        lists.append(removed_keys.select(*keys))
    gone = reduce(DataFrame.unionByName, lists)
    if partition_col is None:
        _swap_in(spark, target.join(gone, keys, "left_anti").unionByName(src), path)
        return
    removed = None if removed_keys is None else removed_keys.select(*keys).withColumn(partition_col, partition_of)
    touched = _touched_values(removed, None, partition_col) if all_removed else _touched_values(src, removed, partition_col)
    if touched:
        target = target.where(_in_partitions(partition_col, touched))
        _swap_in(spark, target.join(gone, keys, "left_anti").unionByName(src), path, partition_col, touched)


def upsert_columns(spark: SparkSession, staged: DataFrame, path: str, keys: Sequence[str],
                   update_cols: Sequence[str], removed_keys: DataFrame | None = None,
                   at: Column | None = None, partition_col: str | None = None,
                   partition_of: Column | None = None, schema: T.StructType | None = None,
                   check: bool = True, version: str | None = None) -> None:
    """Partial merge: on a match only ``update_cols`` change and ``updated_date`` is stamped;
    a new key is inserted with ``created_date`` stamped and ``updated_date`` NULL.

    ``removed_keys`` lists keys to delete (their new version no longer belongs in
    the table). Which side is present is tested with flags, never by
    coalescing values, so an update to NULL is kept. Pass ``check=False`` only
    when the staged keys are unique by construction.

    ``version``: a column of staged rows and removed keys, stored with each row. A
    stored row is changed or removed only by a newer version, so an upsert that is
    repeated leaves the table as it was.
    """
    keys = list(keys)
    update_cols = list(update_cols)
    now = at if at is not None else F.current_timestamp()
    if check:
        check_merge_keys(staged, keys, "staged rows")
    cols = [f.name for f in schema.fields] if schema is not None else staged.columns
    src = staged.withColumn("created_date", now.cast("timestamp")).withColumn(
        "updated_date", F.lit(None).cast("timestamp")).select(*cols)
    named = [*keys, version] if version else keys
    removed = removed_keys.select(*named).distinct() if removed_keys is not None else None
    if partition_col is not None:
        src = src.withColumn(partition_col, partition_of)
        removed = removed.withColumn(partition_col, partition_of) if removed is not None else None
    finish_swaps(spark, path)
    if not table_exists(spark, path):
        _create(src, path, partition_col)
        return
    target = read_table(spark, path, src.schema)
    touched: list = []
    if partition_col is not None:
        touched = _touched_values(src, removed, partition_col)
        if not touched:
            return
        target = target.where(_in_partitions(partition_col, touched))
    newer = lambda row: F.lit(True) if version is None else F.coalesce(
        F.col(f"{row}.{version}") > F.col(f"t.{version}"), F.lit(True))
    if removed is not None:
        same = newer("r")
        for key in keys:
            same &= F.col(f"t.{key}") == F.col(f"r.{key}")
        target = target.alias("t").join(removed.alias("r"), same, "left_anti")
        src = src.join(removed.select(*keys), keys, "left_anti").select(*src.columns)
    t = target.withColumn("_in_target", F.lit(True)).alias("t")
    s = src.withColumn("_in_source", F.lit(True)).alias("s")
    updates = F.col("t._in_target") & F.col("s._in_source") & newer("s")
    changing = {*update_cols, version}
    out_cols = []
    for c in src.columns:
        if c in keys:
            out_cols.append(F.col(c))
        elif c == "updated_date":
            out_cols.append(F.when(updates, now.cast("timestamp")).otherwise(F.col("t.updated_date")).alias(c))
        else:
            kept = F.col("t._in_target").isNotNull()
            if c in changing:
                kept &= ~F.coalesce(updates, F.lit(False))
            out_cols.append(F.when(kept, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    _swap_in(spark, t.join(s, keys, "full_outer").select(*out_cols), path, partition_col, touched)


def replace_groups(spark: SparkSession, rows: DataFrame, path: str, partition_col: str, touched: list) -> None:
    """Replace whole partitions (seasons, say): ``rows`` holds their new contents.

    Touched partitions absent from ``rows`` are cleared; other partitions keep
    their files.
    """
    finish_swaps(spark, path)
    if not table_exists(spark, path):
        write_partitioned(rows, path, partition_col)
        return
    _swap_in(spark, rows, path, partition_col, touched)


# ---------------------------------------------------------------- catalog


def _sql_str(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_layer(spark: SparkSession, database: str, location: str) -> None:
    """Create a namespace pinned to a folder, if it is missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_sql_str(location)}")


def reset_layers(spark: SparkSession, layers: dict[str, str]) -> None:
    """Empty each namespace of its table entries; create those missing at the given location.

    Only entries go: the tables are external, and their files stay where they
    are. Raises ValueError for a managed table, whose files would go with it.
    """
    for database, location in layers.items():
        create_layer(spark, database, location)
        for table in spark.catalog.listTables(database):
            if not table.isTemporary:
                _forget_table(spark, database, table.name)


def _forget_table(spark: SparkSession, database: str, name: str) -> None:
    if spark.catalog.getTable(f"`{database}`.`{name}`").tableType != "EXTERNAL":
        raise ValueError(f"{database}.{name} is a managed table; dropping it would delete its files")
    spark.sql(f"DROP TABLE `{database}`.`{name}`")


def _points_elsewhere(spark: SparkSession, database: str, name: str, path: str) -> bool:
    if not spark.catalog.tableExists(f"`{database}`.`{name}`"):
        return False
    stored_at = spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{name}`").where("col_name = 'Location'").first()[1]
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return to_path(stored_at).toUri().getPath() != to_path(path).toUri().getPath()


def register_table(spark: SparkSession, database: str, name: str, path: str,
                   partitioned: bool = False) -> None:
    """Expose a table folder as ``database.name`` and pick up its partitions.

    A name that stood for another folder is pointed at this one.
    """
    if _points_elsewhere(spark, database, name, path):
        _forget_table(spark, database, name)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` USING parquet LOCATION {_sql_str(path)}")
    if partitioned:
        spark.sql(f"ALTER TABLE `{database}`.`{name}` RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE `{database}`.`{name}`")


def create_typed_table(spark: SparkSession, database: str, name: str, path: str, ddl: str,
                       partition_cols: Sequence[str] = ()) -> None:
    """Create an empty typed table if it is missing; a name that stood for another folder is pointed at this one."""
    if _points_elsewhere(spark, database, name, path):
        _forget_table(spark, database, name)
    parts = f" PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({ddl}) USING parquet{parts} "
              f"LOCATION {_sql_str(path)}")


def cast_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema``, in its order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
