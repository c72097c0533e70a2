"""Loading CSV uploads into the warehouse tables.

A batch of uploads is parsed and validated in one distributed pass.  Files
count as loaded one after another in order of ``uploaded_at`` then
``file_id``: a rejected file changes nothing and does not stop later files,
a file sent twice is loaded twice, and within a table with an ``Id`` key
successive files take consecutive, gap-free id ranges after the table's
previous maximum (rows in line order).

Each target table is appended in one job.  An outcome log in the warehouse
(``_load_log``) records, per target, the state before the append and then
each file's outcome.  A rerun skips files that have an outcome; when a stop
came between an append and its outcomes, the row count recorded before the
append tells whether the rows landed, so they are neither lost nor loaded
twice.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motorlake.operators.checks import key_violations
from motorlake.operators.ids import assign_consecutive_ids, materialize
from motorlake.plans.reports import sales_year_engine_series
from motorlake.schemas import CAR_DATA, CONSUMER_DATA, ID, data_columns
from motorlake.session import checkpoint_dir
from motorlake.sources import csv_files, uploads, warehouse as wh

LOG_TABLE = "_load_log"

ARRIVAL = ["uploaded_at", "file_id", "line_no"]

OUTCOME_COLUMNS = ["file_id", "target_table", "status", "rows_loaded", "first_id", "last_id"]

LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("entry", T.StringType(), False),
    T.StructField("target_table", T.StringType(), False),
    T.StructField("file_id", T.LongType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("rows_loaded", T.LongType(), True),
    T.StructField("first_id", T.LongType(), True),
    T.StructField("last_id", T.LongType(), True),
    T.StructField("rows_before", T.LongType(), True),
    T.StructField("base_id", T.LongType(), True),
    T.StructField("planned_rows", T.LongType(), True),
])

LOADED = "loaded"
REJECTED = "rejected"


class UploadRejected(ValueError):
    """A file failed validation; nothing of it was written."""


def _read_log(spark: SparkSession, warehouse: str) -> DataFrame:
    log = wh.read(spark, warehouse, LOG_TABLE)
    return log if log is not None else spark.createDataFrame([], LOG_SCHEMA)


def _write_log(spark: SparkSession, warehouse: str, rows: list[tuple] | DataFrame) -> None:
    df = rows if isinstance(rows, DataFrame) else spark.createDataFrame(rows, LOG_SCHEMA)
    wh.append(df.select(*LOG_SCHEMA.names), warehouse, LOG_TABLE)


def target_schema(spark: SparkSession, warehouse: str, target: str) -> T.StructType | None:
    """Columns of a target: the existing table's, else the declared ones."""
    existing = wh.read(spark, warehouse, target)
    if existing is not None:
        return existing.schema
    return wh.DECLARED_TABLES.get(target)


def _schema_from_first_upload(spark: SparkSession, pending: DataFrame, lines: DataFrame,
                              target: str) -> T.StructType | None:
    """Columns and inferred types of a new table, from its earliest pending upload with data."""
    mine = pending.where(F.col("target_table") == target)
    with_rows = uploads.data_lines(lines.join(mine.select("file_id"), "file_id", "left_semi")) \
        .select("file_id").distinct()
    first = (mine.join(with_rows, "file_id").orderBy("uploaded_at", "file_id")
             .select("file_id", "column_list").first())
    if first is None or not first["column_list"]:
        return None
    names = list(first["column_list"])
    rows = uploads.data_lines(lines.where(F.col("file_id") == F.lit(first["file_id"])))
    raw = rows.select(*[F.try_element_at("fields", F.lit(i + 1)).alias(n)
                        for i, n in enumerate(names)])
    return csv_files.infer_schema(raw, names)


def _value_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != ID])


def _open_start(log: DataFrame, target: str) -> tuple | None:
    """The latest 'started' entry of ``target`` whose files have no outcome yet."""
    starts = log.where((F.col("entry") == "started") & (F.col("target_table") == target))
    done = log.where(F.col("entry") == "file").select("run_id").distinct()
    open_ = starts.join(done, "run_id", "left_anti").collect()
    if not open_:
        return None
    row = open_[0]
    return row["run_id"], row["rows_before"], row["base_id"], row["planned_rows"]


def load_uploads(spark: SparkSession, files: DataFrame, lines: DataFrame, warehouse: str
                 ) -> DataFrame:
    """Load uploads into their target tables; return one outcome row per file.

    ``files`` holds manifest rows and ``lines`` their content lines (see
    :mod:`motorlake.sources.uploads`).  Outcome columns: ``file_id,
    target_table, status, rows_loaded, first_id, last_id``; ids are NULL when
    nothing was loaded or the target has no ``Id``.  A target that neither
    exists nor is declared is created from the column list and inferred
    types (BIGINT, DOUBLE or STRING) of its earliest upload.
    """
    checkpoint_dir(spark)
    # A run that was stopped is finished first, with just the files it had planned.
    log = _read_log(spark, warehouse)
    done = log.where(F.col("entry") == "file").select("run_id").distinct()
    planned = log.where(F.col("entry") == "planned").join(done, "run_id", "left_anti").select("file_id")
    unfinished = files.join(planned.distinct(), "file_id", "left_semi")
    if not unfinished.isEmpty():
        _load_pending(spark, unfinished, lines, warehouse)
    _load_pending(spark, files, lines, warehouse)
    outcomes = _read_log(spark, warehouse).where(F.col("entry") == "file")
    return files.select("file_id").join(outcomes, "file_id").select(*OUTCOME_COLUMNS)


def _load_pending(spark: SparkSession, files: DataFrame, lines: DataFrame, warehouse: str) -> None:
    """Load those of ``files`` that have no outcome yet."""
    log = _read_log(spark, warehouse)
    finished = log.where(F.col("entry") == "file").select("file_id")
    pending = files.join(finished, "file_id", "left_anti").select(
        "file_id", "file_name", "target_table", "column_list", "uploaded_at"
    )
    targets = [r[0] for r in pending.select("target_table").distinct().collect()]
    schemas = {t: target_schema(spark, warehouse, t) for t in targets}
    for target in [t for t, schema in schemas.items() if schema is None]:
        schemas[target] = _schema_from_first_upload(spark, pending, lines, target)
    # A column list may name Id to supply keys, so checks use the full schemas.
    check_schemas = {t: s for t, s in schemas.items() if s is not None}
    # Parse every pending line once; checks and typed rows both read this copy.
    parsed = uploads.parse_uploads(pending, lines).checkpoint(eager=True)
    problems = uploads.problems_of_parsed(pending, parsed, check_schemas)
    verdicts = uploads.file_verdicts(pending, problems)
    screened = pending.join(verdicts, "file_id").withColumn(
        "rejected", F.col("rejected") | ~F.col("target_table").isin(list(check_schemas) or [""])
    ).checkpoint(eager=True)
    # Only targets where an accepted file lists Id need the key check.
    supplying = {r[0] for r in screened.where(~F.col("rejected") & F.array_contains("column_list", ID))
                 .select("target_table").distinct().collect()}
    keyed = [t for t in supplying if t in check_schemas and ID in check_schemas[t].names]
    for target in keyed:
        bad_keys = supplied_key_violations(spark, warehouse, target, screened, parsed)
        screened = screened.join(bad_keys.withColumn("_bad_key", F.lit(True)), "file_id", "left") \
            .withColumn("rejected", F.col("rejected") | F.coalesce("_bad_key", F.lit(False))) \
            .drop("_bad_key")
    if keyed:
        screened = screened.checkpoint(eager=True)

    # Plan every target, record the plans, append, then record every outcome at once:
    # a run's outcomes are either all written or none are.
    run_id = str(uuid.uuid4())
    plans = [_plan_target(spark, warehouse, t, schemas[t], screened, parsed, log, run_id,
                          supplies_ids=t in keyed)
             for t in sorted(targets)]
    starts = [p["start"] for p in plans if p["start"] is not None]
    if starts:
        empty = {f.name: F.lit(None).cast(f.dataType) for f in LOG_SCHEMA.fields}
        runs = spark.createDataFrame([(s[0], s[2]) for s in starts], "run_id string, target_table string")
        files_planned = screened.join(runs, "target_table").select(
            *(F.lit("planned").alias(n) if n == "entry" else F.col(n) if n in ("run_id", "target_table", "file_id") else c.alias(n)
              for n, c in empty.items()))
        _write_log(spark, warehouse, spark.createDataFrame(starts, LOG_SCHEMA).unionByName(files_planned))
    for p in plans:
        if p["append"]:
            wh.append(p["staged"].select(*p["schema"].names), warehouse, p["target"])
    if plans:
        _log_outcomes(spark, warehouse, reduce(DataFrame.unionByName,
                                               [_outcome_entries(p) for p in plans]))


def supplied_key_violations(spark: SparkSession, warehouse: str, target: str,
                            screened: DataFrame, parsed: DataFrame) -> DataFrame:
    """Files (``file_id``) whose supplied Ids would break the target's primary key.

    A file that lists ``Id`` in its column list supplies its own keys.  It
    is rejected when one of them is NULL, repeats within the file, already
    exists in the table, or was supplied by an earlier file of the batch that
    is not rejected itself (arrival order: ``uploaded_at``, then ``file_id``).
    """
    supplying = screened.where(
        (F.col("target_table") == target) & ~F.col("rejected")
        & F.array_contains("column_list", ID)
    ).select("file_id", F.struct("uploaded_at", "file_id").alias("_order"))
    id_field = T.StructType([T.StructField(ID, T.LongType(), True)])
    ids = uploads.typed_of_parsed(parsed.join(supplying.select("file_id"), "file_id"), id_field) \
        .join(supplying, "file_id")
    existing = wh.read(spark, warehouse, target)
    null_ids = ids.where(F.col(ID).isNull()).select("file_id")
    repeated = ids.where(F.col(ID).isNotNull()).groupBy("file_id", ID).count() \
        .where(F.col("count") > 1).select("file_id")
    bad = null_ids.unionByName(repeated)
    if existing is not None:
        lo, hi = ids.agg(F.min(ID), F.max(ID)).first()
        if lo is not None:
            # Only existing keys inside the supplied range can clash; the range
            # filter lets Parquet statistics skip the rest of the table.
            in_range = existing.select(ID).where(F.col(ID).between(lo, hi))
            bad = bad.unionByName(ids.join(in_range, ID, "left_semi").select("file_id"))
    # The earliest file that is left owns all its Ids, so every turn decides at least one.
    bad = materialize(bad.distinct())
    left = materialize(ids.join(bad, "file_id", "left_anti").select("file_id", ID, "_order"))
    while not left.isEmpty():
        first = left.groupBy(ID).agg(F.min("_order").alias("_first"))
        waiting = left.join(first, ID).where(F.col("_order") != F.col("_first")).select("file_id").distinct()
        loaded = left.join(waiting, "file_id", "left_anti")
        clashing = left.join(waiting, "file_id", "left_semi").join(loaded.select(ID), ID, "left_semi").select("file_id").distinct()
        bad = materialize(bad.unionByName(clashing))
        left = materialize(left.join(waiting, "file_id", "left_semi").join(clashing, "file_id", "left_anti"))
    return bad


def _number_beside_supplied(rows: DataFrame, base: int) -> tuple[DataFrame, list[int]]:
    """Number rows where some files supply their Ids; also the files whose Ids were taken by then.

    In order of arrival, a file without Ids goes on after the largest one in the
    table and in the files before it.  A file whose own Ids were given to rows
    of earlier files is left out.
    """
    clashing = []
    while True:
        left = rows.where(~F.col("file_id").isin(clashing))
        # One row for each file.  Past its own rows, a file's base is the largest Id supplied before it.
        earlier = Window.orderBy("uploaded_at", "file_id").rowsBetween(Window.unboundedPreceding, -1)
        bases = left.groupBy("uploaded_at", "file_id", "_supplied").agg(F.count(F.lit(1)).alias("_n"), F.max(ID).alias("_top")) \
            .withColumn("_numbered", F.coalesce(F.sum(F.when(~F.col("_supplied"), F.col("_n"))).over(earlier), F.lit(0))) \
            .withColumn("_file_base", F.greatest(F.lit(base), F.max(F.when(F.col("_supplied"), F.col("_top") - F.col("_numbered"))).over(earlier)))
        numbered = left.where(~F.col("_supplied")).drop(ID).join(bases.select("file_id", "_file_base"), "file_id")
        generated = assign_consecutive_ids(numbered, ARRIVAL, ID, base=F.col("_file_base").cast("bigint")).drop("_file_base")
        supplied = left.where("_supplied")
        taken = supplied.join(generated.select(ID), ID, "left_semi").orderBy("uploaded_at", "file_id").select("file_id").first()
        if taken is None:
            return generated.unionByName(supplied).drop("_supplied"), clashing
        clashing.append(taken["file_id"])


def _plan_target(spark: SparkSession, warehouse: str, target: str, schema: T.StructType | None,
                 screened: DataFrame, parsed: DataFrame, log: DataFrame, run_id: str,
                 supplies_ids: bool = False) -> dict:
    """Stage the rows of one target's accepted files and decide whether to append them."""
    mine = screened.where(F.col("target_table") == target)
    plan = {"target": target, "schema": schema, "mine": mine, "run_id": run_id, "start": None,
            "append": False, "staged": None, "has_id": False}
    if schema is None:
        return plan
    accepted = mine.where(~F.col("rejected"))
    has_id = ID in schema.names
    rows = uploads.typed_of_parsed(
        parsed.join(accepted.select("file_id"), "file_id"), schema
    ).join(accepted.select("file_id", "uploaded_at",
                           F.array_contains("column_list", ID).alias("_supplied")), "file_id")
    reopened = _open_start(log, target)
    before = wh.row_count(spark, warehouse, target)
    if reopened is not None:
        plan["run_id"], rows_before, base, _ = reopened
    else:
        rows_before, base = before, wh.max_id(spark, warehouse, target) if has_id else None
    if has_id and supplies_ids:
        staged, clashing = _number_beside_supplied(rows, base)
        plan["mine"] = mine.withColumn("rejected", F.col("rejected") | F.col("file_id").isin(clashing))
    elif has_id:
        staged = assign_consecutive_ids(rows.drop(ID, "_supplied"), ARRIVAL, ID, base=F.lit(base).cast("bigint"))
    else:
        staged = rows.drop("_supplied").checkpoint(eager=True)
    planned = staged.count()
    landed = reopened is not None and before == rows_before + planned and planned > 0
    if reopened is None:
        plan["start"] = (plan["run_id"], "started", target, None, None, None, None, None,
                         rows_before, base, planned)
    if not landed and planned > 0 and before != rows_before:
        raise RuntimeError(
            f"table {target} changed during an unfinished load; expected {rows_before} "
            f"or {rows_before + planned} rows, found {before}"
        )
    plan.update(staged=staged, has_id=has_id, append=not landed and planned > 0)
    return plan


def _outcome_entries(plan: dict) -> DataFrame:
    """Log entries with the outcome of every file of one planned target."""
    staged = plan["staged"]
    if staged is not None and plan["has_id"]:
        stats = staged.groupBy("file_id").agg(
            F.count(F.lit(1)).alias("rows_loaded"), F.min(ID).alias("first_id"),
            F.max(ID).alias("last_id"),
        )
    elif staged is not None:
        stats = staged.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_loaded")).select(
            "file_id", "rows_loaded", F.lit(None).cast("bigint").alias("first_id"),
            F.lit(None).cast("bigint").alias("last_id"),
        )
    else:
        stats = None
    out = plan["mine"].select("file_id", "rejected")
    if stats is not None:
        out = out.join(stats, "file_id", "left")
    else:
        out = out.select("file_id", "rejected", F.lit(None).cast("bigint").alias("rows_loaded"),
                         F.lit(None).cast("bigint").alias("first_id"),
                         F.lit(None).cast("bigint").alias("last_id"))
    return out.select(
        F.lit(plan["run_id"]).alias("run_id"), F.lit("file").alias("entry"),
        F.lit(plan["target"]).alias("target_table"), F.col("file_id").cast("bigint"),
        F.when(F.col("rejected"), F.lit(REJECTED)).otherwise(F.lit(LOADED)).alias("status"),
        F.when(F.col("rejected"), F.lit(0)).otherwise(F.coalesce("rows_loaded", F.lit(0)))
        .cast("bigint").alias("rows_loaded"),
        F.when(F.col("rejected"), F.lit(None)).otherwise(F.col("first_id")).cast("bigint")
        .alias("first_id"),
        F.when(F.col("rejected"), F.lit(None)).otherwise(F.col("last_id")).cast("bigint")
        .alias("last_id"),
        F.lit(None).cast("bigint").alias("rows_before"), F.lit(None).cast("bigint").alias("base_id"),
        F.lit(None).cast("bigint").alias("planned_rows"),
    )


def _log_outcomes(spark: SparkSession, warehouse: str, entries: DataFrame) -> None:
    """Record file outcomes; written last, so a stop before it leaves the run open."""
    _write_log(spark, warehouse, entries)


def _rejected_uploads(spark: SparkSession, files: DataFrame, lines: DataFrame, warehouse: str, target: str) -> DataFrame:
    """``file_id`` and ``problem`` for everything that keeps one of ``files`` from being loaded."""
    schema = target_schema(spark, warehouse, target)
    problems = uploads.line_problems(files, lines, {target: schema} if schema else {}) \
        .where(F.col("problem").isin(uploads.REJECTING)).select("file_id", "problem")
    if schema and ID in schema.names and not files.where(F.array_contains("column_list", ID)).isEmpty():
        bad = supplied_key_violations(spark, warehouse, target, files.withColumn("rejected", F.lit(False)),
                                      uploads.parse_uploads(files, lines))
        problems = problems.unionByName(bad.select("file_id", F.lit("Id values that are NULL, repeated or already used").alias("problem")))
    return problems.distinct()


def load_upload(spark: SparkSession, files: DataFrame, lines: DataFrame, warehouse: str) -> DataFrame:
    """Load one or more uploads for one table, all or none; return the rows appended.

    Raises :class:`UploadRejected`, naming files and their problems, when any
    check fails; the target table is then unchanged.
    """
    targets = [r["target_table"] for r in files.select("target_table").distinct().limit(2).collect()]
    if len(targets) != 1:
        raise ValueError("uploads for one table are needed, found " + (", ".join(sorted(targets)) or "none"))
    target = targets[0]
    found = _rejected_uploads(spark, files, lines, warehouse, target).join(files.select("file_id", "file_name"), "file_id") \
        .orderBy("file_name", "file_id", "problem").limit(10).collect()
    if found:
        listed = "; ".join(f"'{r['file_name']}': {r['problem']}" for r in found)
        raise UploadRejected(f"nothing was loaded into {target}, because of {listed}")
    outcome = load_uploads(spark, files, lines, warehouse).agg(
        F.min("first_id").alias("first"), F.max("last_id").alias("last"), F.min(F.col("status") == LOADED).alias("loaded")).first()
    if not outcome["loaded"]:
        raise UploadRejected(f"some files for {target} supply Id values that others took")
    if outcome["first"] is not None:
        return wh.read(spark, warehouse, target).where(F.col(ID).between(outcome["first"], outcome["last"]))
    schema = target_schema(spark, warehouse, target)
    return uploads.typed_rows(files, lines, target, _value_schema(schema)).select(*data_columns(schema))


def load_and_chart(spark: SparkSession, catalogue_files: DataFrame, sales_files: DataFrame,
                   lines: DataFrame, warehouse: str) -> DataFrame:
    """The end-to-end run: create tables, load catalogue and sales uploads, chart.

    Either load failing fails the job.  Returns the yearly Electric /
    Thermal series over the tables as loaded.
    """
    wh.create_tables(spark, warehouse)
    load_upload(spark, catalogue_files, lines, warehouse)
    load_upload(spark, sales_files, lines, warehouse)
    return sales_year_engine_series(
        wh.read(spark, warehouse, CONSUMER_DATA), wh.read(spark, warehouse, CAR_DATA)
    )


def load_csv_file(spark: SparkSession, path: str, warehouse: str, table: str,
                  columns: list[str]) -> DataFrame:
    """Load the CSV file(s) at ``path`` into ``table``; return the rows appended.

    Line 1 of each file is skipped and field i takes the name ``columns[i]``,
    so a header that is one name short does no harm.  Rows are checked
    before anything is written: no data rows, a row with too many fields, a
    non-number in a numeric column or a name the table lacks raise an error
    naming the file and leave the table unchanged.  Short rows are padded
    with NULLs.  A missing table is created from the declared columns or,
    for an unknown table, from the file's columns and inferred types.  In a
    table with ``Id``, new rows take consecutive Ids after the largest one,
    in file order, unless ``columns`` supplies ``Id``; supplied Ids must be
    present, unique and unused.
    """
    try:
        raw = csv_files.read_csv_fields(spark, path, columns)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            raise FileNotFoundError(path) from err
        raise
    schema = target_schema(spark, warehouse, table)
    if schema is None:
        schema = csv_files.infer_schema(raw, columns)
    unknown = [c for c in columns if c not in schema.names]
    if unknown:
        raise UploadRejected(f"'{path}' names columns {unknown} that {table} does not have")
    has_id = ID in schema.names
    supplies_id = ID in columns
    values = schema if supplies_id or not has_id else _value_schema(schema)
    checked = csv_files.checked_rows(raw, columns, values)
    summary = checked.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("too_many"), 1)).alias("too_many"),
        F.count(F.when(F.col("not_number"), 1)).alias("not_number"),
    ).first()
    if summary["rows"] == 0:
        raise UploadRejected(f"'{path}' has no data rows")
    found = [k for k in ("too_many", "not_number") if summary[k]]
    if found:
        raise UploadRejected(f"'{path}' was not loaded: {', '.join(found)} rows found")
    rows = checked.drop("too_many", "not_number")
    if has_id and supplies_id:
        existing = wh.read(spark, warehouse, table)
        lo, hi = rows.agg(F.min(ID), F.max(ID)).first()
        old = existing.select(ID).where(F.col(ID).between(lo, hi)) if existing is not None and lo is not None else None
        both = rows.select(ID) if old is None else rows.select(ID).unionByName(old)
        if key_violations(both, table).limit(1).count():
            raise UploadRejected(f"'{path}' supplies Id values that are NULL, repeated or used")
        staged = rows
    elif has_id:
        base = wh.max_id(spark, warehouse, table)
        staged = assign_consecutive_ids(rows, [F.col("file_name"), F.col("_position")], ID,
                                        base=F.lit(base).cast("bigint"))
    else:
        staged = rows
    if wh.read(spark, warehouse, table) is None:
        wh.create_table(spark, warehouse, table, schema)
    out = staged.select(*schema.names)
    wh.append(out, warehouse, table)
    return out
