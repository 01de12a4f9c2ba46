"""Small synthetic tables with ties, boundary values, duplicates and malformed records."""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadflow import schemas

SCHEMAS = {
    "fact_traffic_flow": schemas.FACTS,
    "dim_images": schemas.IMAGES,
    "dim_cameras": schemas.CAMERAS,
    "dim_vehicles": schemas.VEHICLE_TYPES,
    "camera_updates": schemas.CAMERA_UPDATES,
    "calibration_rules": schemas.CALIBRATION_RULES,
    "upload_requests": schemas.UPLOAD_REQUESTS,
    "upload_log": schemas.UPLOAD_LOG,
    "queue_messages": schemas.QUEUE_MESSAGES,
    "lake_objects": schemas.LAKE_OBJECTS,
    "detector_results": schemas.DETECTOR_RESULTS,
}

NAN = float("nan")
HUB_CAMERA_ID = "CAM-HUB-0001"
REGISTERED_CAMERA_IDS = [
    HUB_CAMERA_ID,
    "a",
    "A",
    "a ",
    "é",
    "～",
    "\U0001f4f7",
    "it's",
    *[f"c{n}" for n in range(16)],
]
SENDER_CAMERA_IDS = [
    *[HUB_CAMERA_ID] * 6,
    *REGISTERED_CAMERA_IDS[:12],
    "CAM-UNKNOWN",
    "stray",
    "",
]
VEHICLE_TYPE_NAMES = ["Unknown", "Car", "Motorcycle", "Bus", "Truck", "Pedestrian"]
# Just before the DST transition (02:00 to 03:00) in the test session's time zone.
START_TIME = datetime(2025, 3, 29, 22)
GAP_SECONDS = [
    0,
    0,
    0,
    1,
    59,
    900,
    1800,
    3599,
    3600,
    3601,
    5400,
    5401,
    10800,
    10801,
    21600,
    25200,
    86400,
]
TIMESTAMP_STRINGS = [
    *(
        "2025-03-30T02:30:00",
        "2025-03-30 08:15",
        "2025-03-30",
        "2025-03-31T23:59:59.999999999Z",
    ),
    *(
        "2025-03-30T18:00:05.5+07:00",
        "2025-03-30T22:10-09:30",
        "1970-01-01T00:00:00",
        "2024-02-29",
    ),
    *(
        "2025-02-29",
        "2025-03-30T24:00:00",
        "2025-03-30T08:00:60",
        "2025-03-30T08",
        "2025-03-30Z",
    ),
    *(
        "2025-03-30T08:00:00\n",
        " 2025-03-30",
        "20250330T080000",
        "2025",
        "0000-01-01",
        "",
        " ",
    ),
    *("2025-03-30T08:00.5", "2025-3-30", "2025-03-30t08:00", "２０２５-03-30", None),
]
INVALID_SIZES = ["12.9", "-3", "", " 1", True, [1], 2**63, 1e30]
COORDINATES = [
    *[(10 + step * 0.004, 20.0) for step in range(6)],
    *[(10.0, 20.0), (10.001, 20.001), (10.0005, 20.004), (-33.005, -141.0)],
    *[
        (5.0, 179.999),
        (5.0, -179.999),
        (5.0, 180.0),
        (89.999, 0.0),
        (89.999, 170.0),
        (90.0, 9.0),
    ],
    *[(0.0, 0.0), (-0.0, 0.001), (None, 20.0), (NAN, 200.0), (105.8, 21.0)],
]


def write_rows(path: Path, schema: StructType, rows: list[tuple]) -> None:
    """Write the rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to `<folder>/<name>.parquet`, the layout the named queries expect."""
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", SCHEMAS[name], rows)
    return str(folder)


def _add_seconds(timestamp: datetime, seconds: float) -> datetime:
    return timestamp + timedelta(seconds=seconds)


def _prepend_random_ids(rng: Random, rows: list[tuple]) -> list[tuple]:
    """Prepend a unique ID to each row. IDs are non-contiguous and independent of row order."""
    return [
        (row_id, *row)
        for row_id, row in zip(rng.sample(range(-9, 9 * len(rows)), len(rows)), rows)
    ]


def _random_image(rng: Random) -> bytes | None:
    objects = rng.choices([0, 1, 2, 3, 5, 7, 79, 80, 255], k=rng.choice([0, 3, 27, 80]))
    valid_image = b"\xff\xd8" + bytes(objects) + b"\xff\xd9"
    return rng.choice(
        [*[valid_image] * 8, valid_image[:-1], valid_image[1:], b"\xff", b"", None]
    )


def _random_uri(rng: Random, index: int) -> str:
    edge_case_uris = [
        "",
        "s3://b",
        "s3:///",
        "S3://b/k/1",
        "http://b/k/1",
        "s3://other/k/1",
        "s3://b/a\nb/ü",
    ]
    return rng.choice([*[f"s3://b/k/{index % 90}"] * 14, *edge_case_uris])


def _generate_facts_and_images(rng: Random) -> tuple[list, list]:
    facts, images = [], []
    clocks = dict.fromkeys(SENDER_CAMERA_IDS, START_TIME)
    vehicle_totals = dict.fromkeys(SENDER_CAMERA_IDS, 0)
    for index in range(1500):
        camera_id = rng.choice(SENDER_CAMERA_IDS)
        clocks[camera_id] = _add_seconds(
            clocks[camera_id],
            rng.choice(GAP_SECONDS[:9] if camera_id == HUB_CAMERA_ID else GAP_SECONDS),
        )
        bad_clock_times = [
            datetime(1970, 1, 1),
            datetime(1969, 12, 31, 23, 30),
            datetime(2044, 1, 1),
        ]
        late_times = [
            datetime(2025, 1, 10),
            datetime(2025, 1, 9, 23, 59, 59),
            datetime(2025, 4, 7),
        ]
        captured_at = rng.choice(
            [*[clocks[camera_id]] * 120, *bad_clock_times, *late_times]
        )
        if rng.random() < 0.25:
            vehicle_totals[camera_id] = rng.choice(
                [0, 0, 0, 3, 14, 15, 44, 45, 45, 60, 300]
            )
        image_id = f"i{rng.choice([*[index] * 30, 7])}"
        for _ in range(rng.choice([*[1] * 12, 2, 3])):
            car_count = rng.randint(0, vehicle_totals[camera_id])
            counts = {
                1: car_count,
                2: vehicle_totals[camera_id] - car_count,
                3: 0,
                4: 0,
                5: 0,
            }
            if rng.random() < 0.06:
                counts[rng.choice([0, 3, 9, -4])] = rng.choice([-1, 2])
            if rng.random() < 0.03:
                del counts[rng.choice([1, 5])]
            congestion_level = rng.choice(["Low", "Medium", "High", "high"])
            event_id, duration_ms = f"e{rng.choice([*[index] * 30, 7])}", rng.choice(
                [0, 20, 35, 9000]
            )
            facts += [
                (
                    event_id,
                    captured_at,
                    camera_id,
                    *type_count,
                    congestion_level,
                    image_id,
                    duration_ms,
                )
                for type_count in counts.items()
            ]
        for _ in range(rng.choice([0, *[1] * 10, 2])):
            uploaded_at = _add_seconds(
                clocks[camera_id], rng.choice([0, 0, 0, -1, 3600, 3601])
            )
            filename = rng.choice(["a.jpg", "", "ü/'%s'"])
            size = rng.choice([0, 99, 120000])
            uri = _random_uri(rng, index)
            images.append((f"i{index}", filename, uri, size, "image/png", uploaded_at))
    rng.shuffle(facts)
    return facts, _prepend_random_ids(rng, images)


def _random_message_body(rng: Random, index: int) -> bytes | None:
    event = {
        "event_id": f"e{rng.choice([index, 5000 + index, 5000 + index // 3])}",
        "image_id": f"i{rng.choice([index, 5000 + index // 2])}",
        "filename": rng.choice(["f.jpg", "", 'ü "quoted"\\\n\U0001f4f7']),
        "s3_uri": _random_uri(rng, index),
        "bucket": rng.choice([*["b"] * 9, "other"]),
        "s3_key": f"k/{rng.choice([1, index % 110, index % 110])}",
        "file_size_bytes": rng.choice(
            [4, 7, 31, 12.9, -3, "12", "007", 1e3, 2**63 - 1]
        ),
        "mime_type": "image/jpeg",
        "source": rng.choice(["pole", "", None]),
        "uploaded_at": rng.choice(TIMESTAMP_STRINGS[:8]),
        "camera_id": rng.choice([*SENDER_CAMERA_IDS, None]),
        "capture_timestamp": rng.choice(TIMESTAMP_STRINGS),
        "relay": {"camera_id": "inner", "event_id": None},
    }
    for _ in range(rng.choice([0, 0, 0, 1, 2])):
        field = rng.choice(list(event))
        corruption_type = rng.randrange(4)
        if corruption_type == 0:
            event[field.upper()] = event.pop(field)
        elif corruption_type == 1:
            event[field] = None
        elif corruption_type == 2:
            event["file_size_bytes"] = rng.choice(INVALID_SIZES)
        else:
            event["uploaded_at"] = rng.choice(TIMESTAMP_STRINGS)
    body = json.dumps(
        event, ensure_ascii=index % 2 == 0, indent=rng.choice([None, 1])
    ).encode()
    malformed = [
        None,
        b"",
        b" \n",
        b"null",
        b"{}",
        b"7",
        b'"{"',
        b"[" + body + b"]",
        body[:-9],
    ]
    malformed += [
        body.replace(b'"', b"'"),
        body.replace(b"jpeg", b"\xff"),
        b"\xef\xbb\xbf" + body,
    ]
    return (
        malformed[index]
        if index < len(malformed)
        else rng.choice([body, b" " + body + b"\n"])
    )


def _generate_requests_and_log(rng: Random) -> tuple[list, list]:
    requests, clock, images = [], START_TIME, [_random_image(rng) for _ in range(12)]
    for _ in range(300):
        clock = _add_seconds(
            clock, rng.choice([0, 0, 0, 0.000001, 0.12, 900, 1800, 3600])
        )
        future_times = [
            _add_seconds(clock, lead_seconds).isoformat() for lead_seconds in (300, 301)
        ]
        camera_id = rng.choice([*SENDER_CAMERA_IDS, None])
        filename = rng.choice(
            [None, "", " ", "a/b.jpg", f"{camera_id}_20250330_023000.jpg"]
        )
        optional_fields = [
            rng.choice([None, "", value]) for value in ("pole", "image/png")
        ]
        capture_timestamp = rng.choice(
            [*TIMESTAMP_STRINGS, *TIMESTAMP_STRINGS[:1] * 9, *future_times * 3]
        )
        request = (
            clock,
            filename,
            rng.choice(images),
            *optional_fields,
            camera_id,
            capture_timestamp,
        )
        requests += [request] * rng.choice([1, 1, 1, 2])
    requests = _prepend_random_ids(rng, requests)
    log = [(10**6, "publish", True, "x", None, START_TIME)]
    for request_id, received_at, *_ in requests:
        for stage in rng.choices(["store", "publish", "Publish"], k=rng.randrange(6)):
            logged_at = _add_seconds(
                received_at, rng.choice([0, 3, 10, 10.000001, -0.000001, 10**6])
            )
            image_id = rng.choice(["x", "y", "Y"])
            log.append(
                (request_id, stage, rng.random() < 0.8, image_id, None, logged_at)
            )
    return requests, log


def _generate_results(rng: Random) -> list[tuple]:
    results = []
    for index in range(700):
        scored_at = _add_seconds(START_TIME, rng.randrange(40) * 450)
        lead_seconds = rng.choice(
            [0, 0, 0, -1, -3600, -3601, 300, 301, 86400, 86401, None]
        )
        num_detections = rng.choice([0, 0, 0, 20, 60, 170])
        class_ids = rng.choices([0, 2, 3, 5, 7, 7, 1, None], k=num_detections)
        confidences = [0.1, 0.25, 0.5, 0.75, 0.9, NAN, None]
        boxes = [
            {"class_id": c, "confidence": rng.choice(confidences)} for c in class_ids
        ]
        result = (
            f"e{rng.choice([index, 9000 + index, 9000 + index // 4])}",
            f"i{index}",
            rng.choice([*SENDER_CAMERA_IDS[:9], "", None]),
            None if lead_seconds is None else _add_seconds(scored_at, lead_seconds),
            rng.choice([boxes, boxes, [*boxes, None], None]),
            5,
            rng.choice([*[None] * 8, "timeout", ""]),
            scored_at,
        )
        results += [result] * rng.choice([1, 1, 1, 2])
    return _prepend_random_ids(rng, results)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = Random(seed)
    facts, images = _generate_facts_and_images(rng)
    requests, log = _generate_requests_and_log(rng)
    locations = [
        "Main St",
        "main st",
        "",
        "  ",
        "\t",
        "Café",
        "Café",
        "50% 'off'",
        "Depot",
    ]
    timestamps = [
        datetime(2020, 1, 1),
        *[row[1] for row in facts if row[2] == HUB_CAMERA_ID][:5],
    ]
    cameras = [
        (
            camera_id,
            rng.choice(locations),
            *rng.choice(COORDINATES),
            rng.choice(timestamps),
        )
        for camera_id in [
            *REGISTERED_CAMERA_IDS,
            *rng.choices(SENDER_CAMERA_IDS[:12], k=25),
        ]
    ]
    updates = [
        (
            rng.choice([*SENDER_CAMERA_IDS, None]),
            rng.choice([*locations, None]),
            *rng.choice(COORDINATES),
        )
        for _ in range(40)
    ]
    key_bucket_pairs = [
        *[(f"k/{n}", "b") for n in range(20, 130)],
        ("k/1", "b"),
        ("k/1", "other"),
    ]
    key_bucket_pairs += [("", ""), ("a\nb/ü", "b"), ("1", "b/k")]
    return {
        "fact_traffic_flow": facts,
        "dim_images": images,
        "dim_cameras": _prepend_random_ids(rng, cameras),
        "dim_vehicles": [
            *enumerate(VEHICLE_TYPE_NAMES),
            *enumerate(VEHICLE_TYPE_NAMES),
            (-4, "Car"),
        ],
        "camera_updates": _prepend_random_ids(rng, updates),
        "calibration_rules": [
            (
                camera_id,
                vehicle_type,
                rng.choice([0, 50, 130, 150, -30]),
                rng.choice([0, -1, 3]),
            )
            for camera_id in (HUB_CAMERA_ID, "a", "stray", "nowhere")
            for vehicle_type in rng.sample([*VEHICLE_TYPE_NAMES, "car"], 5)
        ],
        "upload_requests": requests,
        "upload_log": log,
        "queue_messages": _prepend_random_ids(
            rng,
            [
                (_add_seconds(START_TIME, n * 60.5), _random_message_body(rng, n))
                for n in range(500)
            ],
        ),
        "lake_objects": [
            (*pair, _random_image(rng), None, START_TIME) for pair in key_bucket_pairs
        ],
        "detector_results": _generate_results(rng),
    }
