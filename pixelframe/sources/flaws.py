"""Inspect file headers and trailers to detect images that Spark would silently decode to incorrect pixels."""

from __future__ import annotations

from pixelframe.sources.folders import Folder

CUT, UNSUPPORTED = "cut", "unsupported"

# PNG and JPEG signatures and markers, and the offsets of the bit depth and colour type in a PNG header.
_PNG_START = b"\x89PNG"
_PNG_END = b"IEND\xaeB`\x82"
_JPEG_START = b"\xff\xd8"
_JPEG_SCAN = b"\xff\xda"
_JPEG_END = b"\xff\xd9"
_PNG_LAYOUT = slice(24, 26)
# The decoder keeps only the low bytes of 16-bit greyscale, and drops the alpha channel of greyscale with alpha.
_UNSUPPORTED_PNG_LAYOUTS = (bytes([16, 0]), bytes([8, 4]), bytes([16, 4]))


def detect_image_defect(store: Folder, key: str) -> str | None:
    """Return 'cut' for a truncated PNG or JPEG, 'unsupported' for a PNG layout that decodes incorrectly, else None."""
    with store.file_system.open_input_file(store.locate(key)) as file:
        header = file.read_at(_PNG_LAYOUT.stop, 0)
        trailer = file.read_at(len(_PNG_END), max(file.size() - len(_PNG_END), 0))
    if header.startswith(_PNG_START):
        if header[_PNG_LAYOUT] in _UNSUPPORTED_PNG_LAYOUTS:
            return UNSUPPORTED
        return None if trailer == _PNG_END or _PNG_END in store.read(key) else CUT
    if header.startswith(_JPEG_START) and not trailer.endswith(_JPEG_END):
        return None if _has_jpeg_end_marker(store.read(key)) else CUT
    return None


def _has_jpeg_end_marker(content: bytes) -> bool:
    """Return whether an end-of-image marker appears after the JPEG header segments.

    Cameras append data after the end marker, and embed thumbnails with their own markers before the first scan.
    """
    offset = len(_JPEG_START)
    while content.startswith(b"\xff", offset) and not content.startswith(
        _JPEG_SCAN, offset
    ):
        is_padding = content.startswith(b"\xff\xff", offset)
        offset += (
            1
            if is_padding
            else 2 + int.from_bytes(content[offset + 2 : offset + 4], "big")
        )
    return content.find(_JPEG_END, offset) >= 0
