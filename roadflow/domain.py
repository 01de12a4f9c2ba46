"""Domain constants: road users, congestion levels, day parts and upload defaults."""

from typing import NamedTuple


class RoadUser(NamedTuple):
    """A counted road user type, with its warehouse id, name and detector class id."""

    type_id: int
    name: str
    class_id: int

    @property
    def column(self) -> str:
        """Name of this type's count column in tables with one row per frame."""
        return self.name.lower()


# The counted road users, with their class ids in the COCO label set.
ROAD_USERS = (
    RoadUser(1, "Car", 2),
    RoadUser(2, "Motorcycle", 3),
    RoadUser(3, "Bus", 5),
    RoadUser(4, "Truck", 7),
    RoadUser(5, "Pedestrian", 0),
)
UNKNOWN_VEHICLE_TYPE = (0, "Unknown")
COUNT_COLUMNS = tuple(user.column for user in ROAD_USERS)

# Congestion levels, and the minimum frame totals for Medium and High.
LOW, MEDIUM, HIGH = CONGESTION_LEVELS = ("Low", "Medium", "High")
MEDIUM_CONGESTION_THRESHOLD = 15
HIGH_CONGESTION_THRESHOLD = 45

# Hours of the day by day part; all other hours are "normal".
PEAK_HOURS = (7, 8, 9, 17, 18, 19)
NIGHT_HOURS = (22, 23, 0, 1, 2, 3, 4, 5)

# Typical counts per day part as inclusive ranges, in ROAD_USERS order.
TYPICAL_COUNT_RANGES = {
    "peak": ((15, 30), (40, 80), (2, 6), (1, 3), (5, 15)),
    "night": ((0, 3), (1, 5), (0, 0), (1, 4), (0, 1)),
    "normal": ((5, 15), (15, 35), (0, 2), (0, 2), (2, 6)),
}

# Defaults for unset upload fields.
UNKNOWN_CAMERA = "CAM-UNKNOWN"
DEFAULT_MIME_TYPE = "image/jpeg"
DEFAULT_SOURCE = "grpc_client"
DEFAULT_BUCKET = "raw-images"

# Maximum distance in metres between neighbouring cameras (inclusive).
NEIGHBOUR_RADIUS_M = 500.0
