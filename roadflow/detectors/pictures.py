"""Image decoding, encoding and pixelation. JPEG and PNG require Pillow; binary PPM does not."""

import io
import re
from importlib import import_module
from types import ModuleType

import numpy as np

_PPM_HEADER = re.compile(rb"P6\s+(\d+)\s+(\d+)\s+255\s")
_FORMAT_SIGNATURES = {b"\xff\xd8\xff": "JPEG", b"\x89PNG": "PNG"}

# Both the maximum number of tiles per side of a pixelated region and the minimum tile size in pixels.
_PIXELATION_TILES = 4


def load_image_codec() -> ModuleType:
    """Import `PIL.Image` for JPEG and PNG support. Raises if Pillow is not installed."""
    return import_module("PIL.Image")


def _detect_compressed_format(content: bytes) -> str | None:
    return next(
        (
            name
            for magic, name in _FORMAT_SIGNATURES.items()
            if content.startswith(magic)
        ),
        None,
    )


def decode_image(content: bytes) -> np.ndarray | None:
    """Decode to an RGB array of shape (height, width, 3), or None if invalid or truncated."""
    if header := _PPM_HEADER.match(content):
        width, height = map(int, header.groups())
        pixels = np.frombuffer(content, np.uint8, offset=header.end())
        return (
            pixels.reshape(height, width, 3)
            if pixels.size == width * height * 3 > 0
            else None
        )
    if not _detect_compressed_format(content):
        return None
    try:
        return np.asarray(load_image_codec().open(io.BytesIO(content)).convert("RGB"))
    except OSError:
        return None


def encode_in_original_format(pixels: np.ndarray, original: bytes) -> bytes:
    """Encode pixels in the same format as `original`, without copying its metadata."""
    if not _detect_compressed_format(original):
        return b"P6 %d %d 255\n" % (pixels.shape[1], pixels.shape[0]) + pixels.tobytes()
    buffer = io.BytesIO()
    load_image_codec().fromarray(pixels).save(
        buffer, _detect_compressed_format(original)
    )
    return buffer.getvalue()


def pixelate_regions(pixels: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Return a copy of the image with each region (left, top, right, bottom) pixelated."""
    result = pixels.copy()
    bounds = (
        np.hstack([np.floor(regions[:, :2]), np.ceil(regions[:, 2:])])
        .clip(0)
        .astype(int)
    )
    for left, top, right, bottom in bounds.tolist():
        region = result[top:bottom, left:right]
        tile_size = max(
            _PIXELATION_TILES, -(-max(region.shape[:2]) // _PIXELATION_TILES)
        )
        for y in range(0, region.shape[0], tile_size):
            for x in range(0, region.shape[1], tile_size):
                tile = region[y : y + tile_size, x : x + tile_size]
                tile[:] = tile.mean(axis=(0, 1))
    return result
