"""Command-line interface. Every command is safe to schedule and to retry after a failure."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.detectors import DetectorFactory
from roadflow.detectors.neural import NeuralModel
from roadflow.detectors.stand_in import stand_in_detector
from roadflow.domain import DEFAULT_BUCKET
from roadflow.functions.times import load_time
from roadflow.jobs import (
    alerts,
    archive,
    dead_letters,
    end_to_end,
    maintenance,
    pictures,
    publishing,
    repairs,
    rollups,
    setup,
    training,
    validation,
)
from roadflow.jobs import lake as lake_jobs
from roadflow.jobs.ingest import ingest_uploads
from roadflow.jobs.load import QueueLoad
from roadflow.models.seasonal import make_model_imputer
from roadflow.operators.counting import make_counter_with_fallback, make_range_imputer
from roadflow.operators.lake import get_image_breakdown
from roadflow.plans.catalog import named_queries
from roadflow.session import build_session
from roadflow.sources.buckets import Buckets
from roadflow.sources.inputs import Tables, read_parquet, stream_parquet
from roadflow.sources.lake import Lake, Landing
from roadflow.sources.queue import Queue
from roadflow.sources.scratch import release_scratch
from roadflow.sources.table import Batch, Dimension
from roadflow.sources.warehouse import Warehouse
from roadflow.streaming import alerts as live_alerts
from roadflow.streaming import views
from roadflow.streaming.run import StreamRun

# Streaming jobs by name, each with the schemas of its input streams.
LIVE_JOBS = {
    "first-deliveries": (views.pass_first_deliveries, [schemas.QUEUE_MESSAGES]),
    "hourly-counts": (views.track_hourly_counts, [schemas.FACTS]),
    "camera-status": (views.track_camera_status, [schemas.DETECTOR_RESULTS]),
    "camera-sessions": (views.track_camera_sessions, [schemas.UPLOAD_REQUESTS]),
    "congestion": (live_alerts.watch_congestion, [schemas.DETECTOR_RESULTS]),
    "stuck-zeros": (live_alerts.watch_stuck_zeros, [schemas.DETECTOR_RESULTS]),
    "unqueued-uploads": (
        live_alerts.watch_unqueued_uploads,
        [schemas.UPLOAD_REQUESTS, schemas.UPLOAD_LOG],
    ),
}

OPTIONS = {
    "warehouse": {"required": True, "help": "location of the warehouse"},
    "lake": {"required": True, "help": "location of the image lake"},
    "queue": {"required": True, "help": "location of the event queue"},
    "receipts": {"required": True, "help": "location of the upload receipts"},
    "archive": {"required": True, "help": "location of the blurred images"},
    "root": {
        "required": True,
        "help": "folder for lake, queue, warehouse and checkpoints",
    },
    "checkpoint": {"required": True, "help": "where this job records its progress"},
    "tables": {
        "required": True,
        "help": "a warehouse, or a folder of <table>.parquet exports",
    },
    "files": {"required": True, "help": "a bucket or folder with one file per image"},
    "requests": {"required": True, "help": "Parquet upload requests"},
    "cameras": {"required": True, "help": "Parquet rows of the first cameras"},
    "updates": {"required": True, "help": "Parquet camera updates"},
    "results": {"required": True, "help": "Parquet detector results"},
    "batch": {
        "required": True,
        "type": lambda name: Batch(f"batch {name}"),
        "help": "a name for this input; it is applied only once",
    },
    "image-id": {"required": True},
    "job": {"required": True, "choices": LIVE_JOBS},
    "sources": {"required": True, "nargs": "+", "help": "Parquet folders to follow"},
    "name": {"required": True, "choices": named_queries(), "metavar": "QUERY"},
    "model": {
        "required": True,
        "help": "an ONNX file, or 'stand-in' for stand-in images",
    },
    "bucket": {"default": DEFAULT_BUCKET},
    "interval": {"help": "keep running at this interval, such as '30 seconds'"},
    "batch-bytes": {"type": int, "help": "take in about this much input per batch"},
    "tasks": {"type": int, "help": "spread each batch's images over this many tasks"},
    "impute-by-rules": {
        "help": "if the model fails to load, impute with these calibration rules"
    },
    "impute-learned": {
        "action": "store_true",
        "help": "or with the counts that `train` learned",
    },
    "once-per-event": {
        "action": "store_true",
        "help": "skip events that are already stored",
    },
    "retention-days": {"type": int, "default": 90},
    "now": {
        "type": datetime.fromisoformat,
        "help": "the run's time; by default the current one",
    },
    "output": {"help": "write Parquet to this new folder instead of printing"},
    "rows": {
        "type": int,
        "help": "print at most this many rows of a result; by default all",
    },
    "since": {
        "type": datetime.fromisoformat,
        "help": "leave out facts captured before this",
    },
    "until": {
        "type": datetime.fromisoformat,
        "help": "leave out facts captured from this on",
    },
    "camera-id": {"help": "only this camera"},
    "pictures": {
        "required": True,
        "help": "folder to save the pictures and their index in",
    },
    "log": {"required": True, "help": "the upload server's Parquet log"},
    "buckets": {
        "help": "instead of a lake: a folder of buckets with a file per image, or 's3://'"
    },
    "hashed-names": {
        "action": "store_true",
        "help": "those files are named by SHA-256",
    },
    "max-writes": {
        "type": int,
        "default": 16,
        "help": "merge what is in more pieces than this",
    },
}
STREAM_OPTIONS = ("checkpoint", "interval", "batch-bytes")
LOAD_OPTIONS = (
    "queue",
    "lake?",
    "buckets",
    "hashed-names",
    "warehouse",
    "once-per-event",
    "now",
)
DETECTOR_OPTIONS = ("model", "tasks", "impute-by-rules", "impute-learned")
PAGE_ROWS = 1000

Command = Callable[[SparkSession, argparse.Namespace], None]
_COMMANDS: list[tuple[Command, Sequence[str]]] = []


def _register_command(*options: str) -> Callable[[Command], Command]:
    """Register a subcommand and its options. A trailing `?` makes a required option optional."""

    def register(command: Command) -> Command:
        _COMMANDS.append((command, options))
        return command

    return register


def _get_detector_factory(model: str) -> DetectorFactory:
    return stand_in_detector if model == "stand-in" else NeuralModel(model).detector


def _print_rows(title: str, rows: DataFrame, limit: int | None) -> None:
    """Print a DataFrame in pages, fetching one partition at a time to the driver."""
    print(f"\n{title}")
    string_columns = (rows[index].cast("string") for index in range(len(rows.columns)))
    display_df = rows.select(
        [F.coalesce(column, F.lit("NULL")) for column in string_columns]
    )
    row_iter = (
        display_df if limit is None else display_df.limit(limit)
    ).toLocalIterator()
    is_empty = True
    while page := list(islice(row_iter, PAGE_ROWS)):
        lines = [rows.columns, *page]
        widths = [max(map(len, column)) for column in zip(*lines)]
        is_empty = False
        for line in lines:
            print(" | ".join(map(str.ljust, line, widths)).rstrip())
    if is_empty:
        print("(empty)")


@_register_command("warehouse", "cameras", "now")
def create_warehouse(spark, args):
    """Create any missing star schema tables, and seed the vehicle type and camera dimensions."""
    cameras = read_parquet(spark, args.cameras, schemas.CAMERAS)
    setup.create_warehouse(
        Warehouse(spark, args.warehouse), cameras, args.now or load_time()
    )


@_register_command("warehouse", "tables")
def import_tables(spark, args):
    """Import an exported star schema into the warehouse."""
    setup.import_star_schema(
        Warehouse(spark, args.warehouse), Tables(spark, args.tables).star()
    )


@_register_command("files", "bucket", "lake")
def import_images(spark, args):
    """Import image files from a bucket into the lake, skipping those already present."""
    added_count = lake_jobs.import_images(
        Lake(spark, args.lake), args.files, args.bucket
    )
    print(f"{added_count} new image(s)")


@_register_command("requests", "lake", "queue", "receipts", "bucket", *STREAM_OPTIONS)
def ingest(spark, args):
    """Store uploaded images, publish their events and write their receipts."""
    requests = stream_parquet(
        spark, args.requests, schemas.UPLOAD_REQUESTS, args.batch_bytes
    )
    landing = Landing.at(spark, args.lake, args.queue, args.receipts)
    ingest_uploads(
        requests, landing, StreamRun(args.checkpoint, args.interval), args.bucket
    )


@_register_command(*LOAD_OPTIONS, *DETECTOR_OPTIONS, *STREAM_OPTIONS)
def process_queue(spark, args):
    """Count the road users in the queued images and load the star schema."""
    if bool(args.lake) == bool(args.buckets):
        raise SystemExit("give either --lake or --buckets")
    image_store = (
        Lake(spark, args.lake)
        if args.lake
        else Buckets(spark, args.buckets, args.hashed_names)
    )
    warehouse = Warehouse.existing(spark, args.warehouse)
    imputer = None
    if args.impute_learned:
        imputer = make_model_imputer(
            warehouse.table(training.FALLBACK_MODEL_PATH).read()
        )
    elif args.impute_by_rules:
        imputer = make_range_imputer(
            read_parquet(spark, args.impute_by_rules, schemas.CALIBRATION_RULES)
        )
    counter = make_counter_with_fallback(
        _get_detector_factory(args.model), imputer, args.tasks
    )
    loader = QueueLoad(warehouse, image_store, counter, args.once_per_event, args.now)
    messages = Queue(spark, args.queue).stream(args.batch_bytes)
    loader.run(messages, StreamRun(args.checkpoint, args.interval))


@_register_command("requests", "cameras", "root", "model", "now", "rows")
def run_all(spark, args):
    """Process uploads end to end (lake, queue, detector, warehouse) and print the summary."""
    summary = end_to_end.uploads_to_summary(
        stream_parquet(spark, args.requests, schemas.UPLOAD_REQUESTS),
        read_parquet(spark, args.cameras, schemas.CAMERAS),
        args.root,
        make_counter_with_fallback(_get_detector_factory(args.model)),
        args.now or load_time(),
    )
    _print_rows("vehicle_summary", summary, args.rows)


@_register_command("job", "sources", "warehouse", *STREAM_OPTIONS)
def live(spark, args):
    """Run a streaming job that maintains a live view or alert table."""
    job, source_schemas = LIVE_JOBS[args.job]
    if len(args.sources) != len(source_schemas):
        raise SystemExit(f"{args.job} reads {len(source_schemas)} source(s)")
    streams = [
        stream_parquet(spark, path, schema, args.batch_bytes)
        for path, schema in zip(args.sources, source_schemas)
    ]
    job(
        *streams,
        Warehouse(spark, args.warehouse),
        StreamRun(args.checkpoint, args.interval),
    )


@_register_command("warehouse", "lake", "queue")
def replay_dead_letters(spark, args):
    """Repair and requeue dead-lettered events."""
    table = Warehouse.existing(spark, args.warehouse).dead_letters
    dead_letters.replay_dead_letters(
        table, Lake(spark, args.lake).read(), Queue(spark, args.queue)
    )


@_register_command("warehouse", "updates", "batch", "now")
def upsert_cameras(spark, args):
    """Upsert new and changed cameras into the camera dimension."""
    updates = read_parquet(spark, args.updates, schemas.CAMERA_UPDATES)
    warehouse = Warehouse.existing(spark, args.warehouse)
    maintenance.upsert_cameras(warehouse, updates, args.now or load_time(), args.batch)


@_register_command("warehouse")
def compact_images(spark, args):
    """Deduplicate the image dimension, keeping the most recently loaded row per image."""
    images = Warehouse.existing(spark, args.warehouse).images
    maintenance.compact_image_dimension(images.read(), images)


@_register_command("warehouse", "lake?", "receipts?", "archive?", "max-writes")
def compact_files(spark, args):
    """Compact the small files left by frequent batches in the warehouse and other tables."""
    Warehouse.existing(spark, args.warehouse).compact(args.max_writes)
    if args.lake:
        Lake(spark, args.lake).table.compact(args.max_writes)
    if args.receipts:
        Dimension(spark, args.receipts, schemas.RECEIPTS).compact(args.max_writes)
    if args.archive:
        archive.image_archive_table(spark, args.archive).compact(args.max_writes)


@_register_command("warehouse")
def dedupe_facts(spark, args):
    """Remove duplicate fact rows caused by repeated loads."""
    facts = Warehouse.existing(spark, args.warehouse).facts
    maintenance.deduplicate_facts(facts.read(), facts)


@_register_command("warehouse", "retention-days", "now", "rows")
def expire_facts(spark, args):
    """Remove facts older than the retention period from the fact table."""
    cutoff = (args.now or load_time()) - timedelta(days=args.retention_days)
    expired = maintenance.expire_facts(
        Warehouse.existing(spark, args.warehouse).facts, cutoff
    )
    _print_rows("expired", expired.orderBy("capture_month"), args.rows)


@_register_command("warehouse", "lake", "queue", "retention-days", "now", "rows")
def expire_images(spark, args):
    """Remove lake images past the retention period, unless a pending message references them."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    cutoff = (args.now or load_time()) - timedelta(days=args.retention_days)
    skipped = (
        warehouse.deliveries.read().filter("outcome != 'loaded'").select("delivery_seq")
    )
    processed = warehouse.facts.read().select("delivery_seq").union(skipped).distinct()
    pending = (
        Queue(spark, args.queue).read().join(processed, "delivery_seq", "left_anti")
    )
    lake = Lake(spark, args.lake)
    deletions = warehouse.table("deleted_images")
    outcomes = lake_jobs.expire_images(
        lake, pending, warehouse.images.read(), deletions, cutoff
    )
    _print_rows(
        "images", outcomes.groupBy("outcome").count().orderBy("outcome"), args.rows
    )


@_register_command("warehouse", "lake?")
def superseded(spark, args):
    """List directories no longer referenced by any table, for external storage cleanup."""
    lake_tables = [Lake(spark, args.lake).table] if args.lake else []
    for table in (*Warehouse.existing(spark, args.warehouse).tables(), *lake_tables):
        for folder in table.superseded():
            print(folder)


@_register_command("requests", "log", "queue", "receipts", "bucket")
def requeue_uploads(spark, args):
    """Publish the missing events for uploads that were stored but never queued."""
    requests = read_parquet(spark, args.requests, schemas.UPLOAD_REQUESTS)
    upload_log = read_parquet(spark, args.log, schemas.UPLOAD_LOG)
    receipts = Dimension(spark, args.receipts, schemas.RECEIPTS)
    repairs.requeue_stored_uploads(
        requests, upload_log, Queue(spark, args.queue), receipts, args.bucket
    )


@_register_command("warehouse", "tables", "model")
def record_failures(spark, args):
    """Record the cause of every storage, publish, image load and detection failure."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    repairs.record_failure_causes(
        warehouse, Tables(spark, args.tables), _get_detector_factory(args.model)
    )


@_register_command("warehouse", "lake", "model")
def fit_calibration(spark, args):
    """Fit per-camera calibration rules by recounting the images still in the lake."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    lake = Lake(spark, args.lake).read()
    star = warehouse.star()
    recounts = maintenance.recount_images(
        star.facts, star.images, lake, _get_detector_factory(args.model)
    )
    training.write_calibration_rules(warehouse, star.facts, recounts)


@_register_command("warehouse", "lake", "model")
def rescore(spark, args):
    """Rescore frames whose images are still in the lake, using a different detector."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    lake = Lake(spark, args.lake).read()
    images = warehouse.images.read()
    maintenance.rescore_stored_frames(
        warehouse.facts, images, lake, _get_detector_factory(args.model)
    )


@_register_command("lake", "archive", "model", "tasks")
def archive_images(spark, args):
    """Archive the lake's images, pixelating the faces and licence plates the model detects."""
    lake = Lake(spark, args.lake).read()
    target = archive.image_archive_table(spark, args.archive)
    archive.archive_blurred_images(
        lake, target, NeuralModel(args.model).locator, args.tasks
    )


@_register_command("warehouse")
def build_rollups(spark, args):
    """Build the hourly and daily rollups and the distinct-frame sketches."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    for build in (
        rollups.build_hourly_rollup,
        rollups.build_daily_rollup,
        rollups.build_sketches,
    ):
        build(warehouse, warehouse.facts.read())


@_register_command("warehouse", "results", "batch")
def update_rollup(spark, args):
    """Merge newly scored frames into the hourly rollup."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    results = read_parquet(spark, args.results, schemas.DETECTOR_RESULTS)
    rollups.update_hourly_rollup(
        warehouse, results, warehouse.stored_events(), args.batch
    )


@_register_command("warehouse", "requests")
def validate_uploads(spark, args):
    """Split upload requests into valid and invalid rows using the data-quality rules."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    requests = read_parquet(spark, args.requests, schemas.UPLOAD_REQUESTS)
    validation.validate_uploads(warehouse, requests, warehouse.cameras.read())


@_register_command("warehouse", "now")
def validate_facts(spark, args):
    """Split stored frames into valid and invalid ones using the data-quality rules."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    star = warehouse.star()
    validation.validate_facts(
        warehouse, star.facts, star.vehicle_types, args.now or load_time()
    )


@_register_command("warehouse")
def refresh_alerts(spark, args):
    """Refresh the stuck-at-zero, silent-camera and high-congestion alert tables."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    for name in alerts.ALERTS:
        alerts.refresh_alerts(warehouse, warehouse.star(), name)


@_register_command("warehouse", "now")
def train(spark, args):
    """Fit the forecast, congestion, fallback and clustering models."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    cutoff = args.now or load_time()
    facts = warehouse.facts.read()
    training.write_forecast(warehouse, facts, cutoff)
    training.write_congestion_predictions(warehouse, facts, cutoff)
    training.write_fallback_model(warehouse, facts)
    training.write_camera_clusters(warehouse, facts)


@_register_command("warehouse", "rows")
def refresh_dashboard(spark, args):
    """Publish the six dashboard datasets and print their control totals."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    _print_rows(
        "dashboard",
        publishing.refresh_dashboard(warehouse, warehouse.star()),
        args.rows,
    )


@_register_command("warehouse", "since", "until", "rows")
def report(spark, args):
    """Write and print the five warehouse check reports."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    star = warehouse.star(args.since, args.until)
    for name, table in publishing.write_warehouse_report(warehouse, star).items():
        _print_rows(name, publishing.restore_write_order(table), args.rows)


@_register_command("warehouse", "lake", "image-id", "pictures?", "rows")
def show_image(spark, args):
    """Print an image's counts by vehicle type, and export the image if --pictures is set."""
    star = Warehouse.existing(spark, args.warehouse).star()
    lake = Lake(spark, args.lake).read()
    _print_rows(
        args.image_id, get_image_breakdown(star, lake, args.image_id), args.rows
    )
    if args.pictures:
        exported = pictures.export_pictures(
            star, lake, args.pictures, image_id=args.image_id
        )
        _print_rows(
            args.pictures, exported.select("status", "file_name").distinct(), args.rows
        )


@_register_command("warehouse", "lake", "pictures", "camera-id", "image-id?", "rows")
def export_pictures(spark, args):
    """Export one image, one camera's images or all images, with an index of their counts."""
    star = Warehouse.existing(spark, args.warehouse).star()
    lake = Lake(spark, args.lake).read()
    entries = pictures.export_pictures(
        star, lake, args.pictures, args.camera_id, args.image_id
    )
    _print_rows(
        args.pictures, entries.groupBy("status").count().orderBy("status"), args.rows
    )


@_register_command("name", "tables", "camera-id", "now", "output", "rows")
def query(spark, args):
    """Run a named query on a warehouse or exported tables, optionally for a camera or time."""
    query_fn = named_queries()[args.name]
    parameters = inspect.signature(query_fn).parameters
    datetime_params = [
        name for name in parameters if parameters[name].annotation is datetime
    ]
    options = {
        "camera_id": args.camera_id,
        datetime_params[0] if datetime_params else "moment": args.now,
    }
    kwargs = {name: value for name, value in options.items() if value is not None}
    if unsupported := sorted(kwargs.keys() - parameters.keys()):
        raise SystemExit(f"{args.name} takes no {' or '.join(unsupported)}")
    result = query_fn(spark, args.tables, **kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        _print_rows(args.name, result, args.rows)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per registered command."""
    parser = argparse.ArgumentParser("roadflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for option in options:
            flag = option.rstrip("?")
            overrides = {"required": False} if "?" in option else {}
            subparser.add_argument(f"--{flag}", **OPTIONS[flag] | overrides)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("roadflow").setLevel(logging.INFO)
    with build_session() as spark:
        try:
            args.command(spark, args)
        except FileNotFoundError as error:
            raise SystemExit(f"roadflow: {error}") from error
        finally:
            release_scratch(spark)
