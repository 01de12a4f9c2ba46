"""Stub detector for synthetic images whose bytes directly encode the class ids of their objects."""

from roadflow.detectors import Detector

# JPEG start-of-image (SOI) and end-of-image (EOI) markers.
JPEG_START = b"\xff\xd8"
JPEG_END = b"\xff\xd9"

# Each byte below this value encodes one object of that class id; all other bytes are padding.
CLASS_COUNT = 80


def stand_in_detector() -> Detector:
    """Create the stub detector."""
    padding_bytes = bytes(range(CLASS_COUNT, 256))

    def detect(content: bytes) -> list[int] | None:
        if content.startswith(JPEG_START) and content.endswith(JPEG_END):
            return list(content.translate(None, padding_bytes))
        return None

    return detect
