"""Object detectors, the only Python code in the library that runs per image.

A detector takes image bytes and returns the class id of every detected object, or None if the bytes
are not a valid image. Jobs take a detector factory so that each task loads its model only once.
"""

from collections.abc import Callable, Sequence

Detector = Callable[[bytes], Sequence[int] | None]
DetectorFactory = Callable[[], Detector]
