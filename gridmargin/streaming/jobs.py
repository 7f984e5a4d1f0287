"""Structured Streaming jobs over files as they land.

Every job streams the paths of new files, which Spark records in the job's
checkpoint, and reads the files of a micro-batch with the batch readers, so
files whose columns differ are aligned alike.  A batch adds its reduced rows
to the job's table as a folder of its own; the table is read through an
order-free rule (keep one copy, keep the latest version, keep the lowest
ratio), so:

* a stop at any point loses nothing: untaken files are taken on restart;
* a batch replayed after a failure changes nothing;
* late rows, of any age, count; none is dropped, so no watermark is needed
  and no state is kept in Spark beyond file progress;
* a batch never reads the table.

The jobs run with ``Trigger.AvailableNow`` (take everything there, then
stop); the same functions run continuously with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmargin.operators.methods import worst_constraint_scores
from gridmargin.operators.prices import converged_mtus, parse_spot_prices, spot_file_prices, valid_prices
from gridmargin.operators.reports import compliance_rate
from gridmargin.operators.scope import DEFAULT_ZONES, study_scope
from gridmargin.plans.domain import DEDUPED_COLUMNS, dedupe_records, latest_versions
from gridmargin.session import checkpoint_dir, fresh_table_path, use_utc
from gridmargin.sources.files import (
    DOMAIN_TYPES,
    TEXT_FILE_SCHEMA,
    require_files,
    scan_domain,
    scan_spot_folder,
    table_path,
    with_types,
)
from gridmargin.sources.sinks import Reducer, add_batch, query_id, read_batches

BatchHandler = Callable[[DataFrame, int], None]


def run_until_caught_up(stream: DataFrame, handler: BatchHandler, checkpoint: str) -> None:
    """Process every file available now, then stop; progress is kept in ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_glob(path: str, *others: str) -> str:
    """A glob for table locations of one folder, so single files and folders can be streamed alike."""
    head, _, last = path.rstrip("/").rpartition("/")
    return f"{head}/{{{','.join([last, *(o.rstrip('/').rpartition('/')[2] for o in others)])}}}"


LISTING = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType()),
])


# Bytes of landed files for one file of a batch, at least.
FILE_BYTES = 8 << 20


def batch_adder(spark: SparkSession, table: str, read: Callable[[list[str]], DataFrame], rule: Reducer,
                source: Callable[[], str]) -> BatchHandler:
    """Read the files of a micro-batch, reduce their rows by the table's rule and add them to it."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        files = [r.path for r in batch.select("path").collect()]  # paths of this batch only
        if files:
            size = spark.read.format("binaryFile").load(files).agg(F.sum("length")).first()[0]  # no file is opened
            add_batch(rule(read(files)).coalesce(1 + size // FILE_BYTES), table, source(), batch_id)
    return handle


def maintain(spark: SparkSession, folder: str, table: str, checkpoint: str, read: Callable[[list[str]], DataFrame],
             rule: Reducer, schema: T.StructType, max_files_per_trigger: int | None = None,
             glob: str = "*.parquet") -> DataFrame:
    """Add the files that landed in ``folder`` to ``table`` and return the combined table.

    ``read`` turns paths into rows of ``schema``; ``rule`` reduces them.
    """
    reader = spark.readStream.format("binaryFile").schema(LISTING).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    run_until_caught_up(reader.load(folder).select("path"),
                        batch_adder(spark, table, read, rule, lambda: query_id(spark, checkpoint)), checkpoint)
    return rule(read_batches(spark, table, rule(spark.createDataFrame([], schema)).schema))


# ---------------------------------------------------------------------------
# Rules: applied to a batch and to the whole table alike.
# ---------------------------------------------------------------------------


def lowest_scores(rows: DataFrame) -> DataFrame:
    """The worst constraint of each (zone, MTU): the minimum of ratio, id and name."""
    return worst_constraint_scores(rows, zones=None, trim=False, carry=("id",))


def first_prices(prices: DataFrame) -> DataFrame:
    """The first valid price of each (MTU, zone) by file name, then line."""
    best = prices.groupBy("mtu", "zone").agg(F.min(F.struct("source_file", "line_no", "price")).alias("_f"))
    return best.select("mtu", "zone", "_f.price", "_f.source_file", "_f.line_no")


def one_line_each(lines: DataFrame) -> DataFrame:
    return lines.dropDuplicates(["source_file", "line_no"])


# ---------------------------------------------------------------------------
# Jobs over the input tables of a data folder.
# ---------------------------------------------------------------------------

SPOT_COLUMNS = ("source_file", "line_no", "mtu", "MapCode", "price", "update_time", "sequence")


def _locations(spark: SparkSession, name: str, table: str | None, checkpoint: str | None) -> tuple[str, str]:
    run = fresh_table_path(spark, name)
    return table or run, checkpoint or f"{checkpoint_dir(spark)}/streams/{name}/{run.rsplit('/', 1)[-1]}"


def _domain_job(spark: SparkSession, data_dir: str, source: str | None, name: str, table: str | None,
                checkpoint: str | None, limit: int | None, rule: Reducer,
                prepare: Reducer = lambda rows: rows) -> DataFrame:
    """A table over domain files, which may lack columns or differ in numeric types.

    Only the files of a batch are opened, and each takes the domain's types,
    so what landed earlier or lands later does not matter.
    """
    use_utc(spark)
    path = source or stream_glob(table_path(data_dir, "flow_domain"))
    require_files(spark, path)
    table, checkpoint = _locations(spark, name, table, checkpoint)
    nothing = spark.createDataFrame([], ", ".join(f"`{c}` {t}" for c, t in DOMAIN_TYPES.items()))
    return maintain(spark, path, table, checkpoint, lambda files: prepare(with_types(scan_domain(spark, files))),
                    rule, prepare(nothing).schema, limit)


def _spot_job(spark: SparkSession, data_dir: str, source: str | None, name: str, table: str | None,
              checkpoint: str | None, limit: int | None, rule: Reducer, prepare: Reducer) -> DataFrame:
    """A table over files of raw spot price lines."""
    use_utc(spark)
    path = source or stream_glob(table_path(data_dir, "day_ahead_price_raw"))
    schema = spark.read.parquet(path).schema
    table, checkpoint = _locations(spark, name, table, checkpoint)
    return maintain(spark, path, table, checkpoint,
                    lambda files: prepare(spark.read.schema(schema).parquet(*files)), rule,
                    prepare(spark.createDataFrame([], schema)).schema, limit)


def incremental_flow_domain_ingest(spark: SparkSession, data_dir: str, source: str | None = None,
                                   table: str | None = None, checkpoint: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest domain files as they arrive into the de-duplicated domain table (one row per id)."""
    return _domain_job(spark, data_dir, source, "flow_domain_ingested", table, checkpoint,
                       max_files_per_trigger, dedupe_records).select(*DEDUPED_COLUMNS)


def incremental_spot_price_ingest(spark: SparkSession, data_dir: str, source: str | None = None,
                                  table: str | None = None, checkpoint: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Add landed spot price lines to the typed spot table, one row per (file, line)."""
    return _spot_job(spark, data_dir, source, "spot_prices_ingested", table, checkpoint,
                     max_files_per_trigger, one_line_each, parse_spot_prices).select(*SPOT_COLUMNS)


# Files of three periods whose columns and types differ.
DOMAIN_PERIODS = ("flow_domain_early", "flow_domain", "flow_domain_late")


def flow_domain_drift_ingest(spark: SparkSession, data_dir: str, source: str | None = None,
                             table: str | None = None, checkpoint: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Load domain files whose schemas changed over the years into one table, aligned by column name.

    Every row of every file is kept, repeats included, with all columns found
    in any file.  Files may land one by one, in any order; each is taken once.
    A folder without Parquet files raises ``FileNotFoundError``.
    """
    use_utc(spark)
    path = source or stream_glob(*(table_path(data_dir, name) for name in DOMAIN_PERIODS))
    require_files(spark, path)
    table, checkpoint = _locations(spark, "flow_domain_periods", table, checkpoint)
    rows = maintain(spark, path, table, checkpoint, lambda files: scan_domain(spark, files), lambda rows: rows,
                    T.StructType(), max_files_per_trigger)
    known = [c for c in DOMAIN_TYPES if c in rows.columns]
    return rows.select(*known, *sorted(set(rows.columns) - set(known)))


def _scored_domain(rows: DataFrame) -> DataFrame:
    return worst_constraint_scores(study_scope(rows), zones=DEFAULT_ZONES, carry=("id",))


def streaming_acer_scores(spark: SparkSession, data_dir: str, source: str | None = None,
                          table: str | None = None, checkpoint: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Worst-constraint scores of DK1 and DK2 kept current as domain rows arrive."""
    return _domain_job(spark, data_dir, source, "acer_scores_stream", table, checkpoint,
                       max_files_per_trigger, lowest_scores, _scored_domain).select(
        "dateTimeUtc", "biddingZoneFrom", "cnecName", "worst_cnec", "ratio")


def streaming_compliance_rate(spark: SparkSession, data_dir: str, source: str | None = None,
                              table: str | None = None, checkpoint: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-zone ACER compliance: the rate over the scores kept as domain rows arrive."""
    return compliance_rate(streaming_acer_scores(
        spark, data_dir, source, table, checkpoint, max_files_per_trigger))


def streaming_latest_domain(spark: SparkSession, data_dir: str, source: str | None = None,
                            table: str | None = None, checkpoint: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Current domain table holding the latest publication of each constraint key."""
    return _domain_job(spark, data_dir, source, "flow_domain_latest_stream", table, checkpoint,
                       max_files_per_trigger, latest_versions).select(
        "dateTimeUtc", "tso", "cnecName", "contName", "direction", "id", "ram", "aac",
        "shadowPrice", "publicationTimeUtc")


def streaming_price_convergence(spark: SparkSession, data_dir: str, source: str | None = None,
                                table: str | None = None, checkpoint: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Converged MTUs per assessed zone, kept current as spot price lines arrive."""
    prices = _spot_job(spark, data_dir, source, "convergence_stream", table, checkpoint,
                       max_files_per_trigger, first_prices, lambda raw: valid_prices(parse_spot_prices(raw)))
    return converged_mtus(prices).select("assessed_zone", "mtu")


def incremental_spot_file_ingest(spark: SparkSession, folder: str, table: str,
                                 checkpoint: str | None = None,
                                 max_files_per_trigger: int | None = 100) -> DataFrame:
    """Ingest tab-separated spot price files as they land in ``folder`` into the typed spot table.

    The checkpoint records which files were taken, so a restart picks up only
    new files; a file taken twice contributes its lines once.
    """
    use_utc(spark)
    checkpoint = checkpoint or checkpoint_dir(spark) + "/streams/spot_files/" + table.rstrip("/").rsplit("/", 1)[-1]
    raw = T.StructType([T.StructField(c, T.StringType()) for c in
                        ("source_file", "DateTimeUTC", "MapCode", "PricePerMWh")]).add("line_no", "long")
    return maintain(spark, folder, table, checkpoint,
                    lambda files: parse_spot_prices(scan_spot_folder(spark, files)), one_line_each,
                    parse_spot_prices(spark.createDataFrame([], raw)).schema, max_files_per_trigger,
                    "*.csv").select(*SPOT_COLUMNS)


def spot_folder_ingest(spark: SparkSession, data_dir: str, source: str | None = None, table: str | None = None,
                       checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest published spot price files as they land into the typed spot table, one row per line.

    The price files arrive as rows of the ``spot_price_file`` table.  What was
    taken is recorded in the checkpoint, and a price file that is delivered
    again contributes its lines once.
    """
    use_utc(spark)
    path = source or stream_glob(table_path(data_dir, "spot_price_file"))
    require_files(spark, path)
    table, checkpoint = _locations(spark, "spot_prices_from_files", table, checkpoint)
    return maintain(spark, path, table, checkpoint,
                    lambda files: spot_file_prices(spark.read.schema(TEXT_FILE_SCHEMA).parquet(*files)),
                    lambda lines: lines.dropDuplicates(["file_name", "line_no"]),
                    spot_file_prices(spark.createDataFrame([], TEXT_FILE_SCHEMA)).schema, max_files_per_trigger)
